"""Structured Streaming jobs over arriving request-line files."""
