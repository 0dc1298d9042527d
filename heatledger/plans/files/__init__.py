"""Queries over incoming JSON files."""
