"""Queries that merge staged batches and feed deliveries into the store."""
