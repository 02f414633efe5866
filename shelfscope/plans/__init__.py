"""The data models and reports, each a function of DataFrames."""
