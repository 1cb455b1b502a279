"""Business reports. Each takes a folder containing a loaded warehouse or raw Parquet tables."""
