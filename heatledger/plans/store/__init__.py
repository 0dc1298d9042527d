"""Queries that audit and maintain the store."""
