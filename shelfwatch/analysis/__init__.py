"""Reports on cleaned records and review logs. Each report takes DataFrames and returns a DataFrame."""
