"""Reports on logs, events, viewers and titles. Each report takes DataFrames and returns a DataFrame."""
