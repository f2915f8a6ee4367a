"""Readers and writers: declared-schema tables, CSV and text files, catalog tables."""
