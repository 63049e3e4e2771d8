"""Append-only sinks. Rows are never overwritten or deleted, so retries cannot lose data."""
