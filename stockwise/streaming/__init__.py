"""Structured Streaming jobs over the feeds read as file streams."""
