"""Structured Streaming jobs over arriving crash-table files."""
