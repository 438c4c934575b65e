"""Relational operators: each takes and returns DataFrames and never collects data to the driver."""
