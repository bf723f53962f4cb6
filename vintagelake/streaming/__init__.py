"""Structured Streaming load of landed responses."""
