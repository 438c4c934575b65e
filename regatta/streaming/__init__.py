"""Structured Streaming jobs over the stage log."""
