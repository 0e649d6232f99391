"""The models, each a function from raw tables (or other models) to a DataFrame."""
