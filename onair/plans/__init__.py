"""The jobs' logic as functions from DataFrames to DataFrames."""
