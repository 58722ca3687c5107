"""Structured Streaming jobs over person rows as they land."""
