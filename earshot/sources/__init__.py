"""Data sources and sinks: Parquet folders, CSV files and the warehouse."""
