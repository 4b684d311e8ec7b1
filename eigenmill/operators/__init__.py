"""Operators take DataFrames and column names, and return DataFrames or small fitted models."""
