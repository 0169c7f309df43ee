"""Embedding deduplication and search."""
