"""Sales reports on the loaded table."""
