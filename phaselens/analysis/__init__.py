"""Analyses of a typed trace. Each takes DataFrames and returns a DataFrame."""
