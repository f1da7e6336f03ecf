"""Structured Streaming jobs over the live rating queue."""
