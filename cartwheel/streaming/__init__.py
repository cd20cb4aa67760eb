"""Structured Streaming jobs over the landing folder of hourly batch files."""
