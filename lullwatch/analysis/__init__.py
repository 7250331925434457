"""Reports on historical data. Each report is a function that takes DataFrames and returns a DataFrame."""
