"""Readers and writers for the supported input and export formats."""
