"""Data sources and sinks: match files, Parquet tables and scratch space."""
