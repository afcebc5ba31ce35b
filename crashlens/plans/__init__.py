"""The analyses and reports, each a function of loaded DataFrames returning a lazy DataFrame."""
