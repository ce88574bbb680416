"""Analytics plans: cleaning, intermediate tables, dimensions, facts, reports,
metrics, checks and history, each a function from DataFrames to a DataFrame."""
