"""The queries, as functions from input DataFrames to result DataFrames."""
