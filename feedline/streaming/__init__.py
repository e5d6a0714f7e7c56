"""Structured Streaming jobs over landed tables and polled feeds."""
