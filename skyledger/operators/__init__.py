"""Reusable relational operators: deduplication, history, keys and joins."""
