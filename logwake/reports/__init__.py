"""Read-only reports. Each takes one or more DataFrames and returns a DataFrame."""
