"""Structured Streaming jobs over landed raw batch files."""
