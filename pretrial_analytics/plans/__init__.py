"""Logical plans of the analysis, as functions from DataFrames to DataFrames."""
