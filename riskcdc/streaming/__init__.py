"""Structured Streaming versions of the change-capture jobs."""
