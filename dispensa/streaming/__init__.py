"""Structured Streaming jobs over history tables arriving as files."""
