"""Data sources and sinks: CSV exports, raw Parquet tables and the stored warehouse."""
