"""Reusable relational building blocks, each a function of DataFrames."""
