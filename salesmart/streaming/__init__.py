"""Structured Streaming jobs over a landing folder of daily order files."""
