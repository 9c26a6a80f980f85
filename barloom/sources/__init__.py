"""Data sources and sinks: input tables, topics and keyed tables."""
