"""Read-only reports. Each takes tables as DataFrames and returns a DataFrame."""
