"""Readers and writers: landed event lines, NDJSON logs, commits, tables and CSV files."""
