"""Data sources and sinks: topics, Parquet folders, named tables and shared scratch space."""
