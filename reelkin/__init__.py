"""Spark jobs for movie ratings, co-appearance graphs, purchases, people and geographic zones."""

__version__ = "0.1.0"
