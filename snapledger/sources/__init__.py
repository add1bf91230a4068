"""Data sources: HTTP endpoints, JSON bodies, CSV files, roster envelopes and landing tables."""
