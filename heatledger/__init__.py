"""Validation, reporting, loading and fleet analytics for heat-sterilization runs, on Spark."""
