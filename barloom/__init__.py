"""Price-bar feeds, streaming ingest, moving averages and market analytics on Apache Spark."""
