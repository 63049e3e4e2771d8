"""Data sources and their serialization formats."""
