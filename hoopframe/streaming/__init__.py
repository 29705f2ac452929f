"""Structured Streaming jobs over arrival-ordered feeds of the raw tables."""
