"""Operators: transformations that take DataFrames and table specs and return DataFrames."""
