"""Queries that replay recorded tables through the streaming jobs."""
