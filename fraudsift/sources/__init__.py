"""Data sources and sinks: Parquet tables, CSV exports and output folders."""
