"""Structured Streaming versions of the landing and staging jobs."""
