"""Structured Streaming jobs: the correction feed and landing extract files."""
