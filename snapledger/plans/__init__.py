"""Batch jobs: setup, extract, conversions, loads, exports and the two daily runs."""
