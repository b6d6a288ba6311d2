"""Structured Streaming jobs over the viewing stream, correction files and
stock messages."""
