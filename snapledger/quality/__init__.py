"""Data quality checks on the feed before a load and on the table after it."""
