"""Structured Streaming jobs over observation lines as they land."""
