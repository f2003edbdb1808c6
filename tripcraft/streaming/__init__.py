"""Structured Streaming jobs over the trip message topic and trip records."""
