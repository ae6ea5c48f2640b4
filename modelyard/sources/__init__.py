"""Readers and writers for tables, file formats and request bodies."""
