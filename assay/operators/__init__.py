"""Reusable DataFrame operators: relational helpers, profiling, quantiles, windows, models."""
