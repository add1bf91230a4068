"""Structured Streaming jobs that update tables incrementally as rows arrive.

Rows may arrive days late and must still be processed, so no job sets a watermark. The final table
contents are independent of arrival order, batch boundaries and restarts.
"""
