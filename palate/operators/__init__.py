"""Reusable operators that map DataFrames to DataFrames or fitted models, for any column names."""
