"""Queries on cycle schedules and the time series of their readings."""
