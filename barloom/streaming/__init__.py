"""Structured Streaming jobs that read the topic and maintain tables from it."""
