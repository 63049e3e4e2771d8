"""Structured Streaming jobs over the city topics and the feed."""
