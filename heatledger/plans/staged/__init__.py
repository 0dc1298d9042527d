"""Queries that validate and report on staged batches, or compare them with the store."""
