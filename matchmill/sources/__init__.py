"""Data sources and sinks: tables, topics and restart-safe Parquet folders."""
