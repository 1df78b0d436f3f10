"""Structured Streaming jobs over the grade-entry feed."""
