"""Structured Streaming versions of the staging and metric jobs."""
