"""Reusable DataFrame operators: aggregation, time-series windows, ordering."""
