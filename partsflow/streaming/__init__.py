"""Structured Streaming versions of the store's live feeds."""
