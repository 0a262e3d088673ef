"""Readers and writers: the project's tables, raw request lines and CSV output."""
