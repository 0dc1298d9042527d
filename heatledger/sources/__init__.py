"""Readers and writers for input tables, JSON files, reports, the store and databases."""
