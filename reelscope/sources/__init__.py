"""Batch and streaming readers for files, catalog tables and lookups."""
