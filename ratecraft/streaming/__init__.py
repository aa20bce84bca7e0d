"""Structured Streaming jobs over the rating feed and arriving rating files."""
