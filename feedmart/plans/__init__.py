"""The warehouse models and reports, each a function of input DataFrames."""
