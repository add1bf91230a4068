"""Data sinks: Parquet tables, CSV exports and database tables, each overwritten atomically."""
