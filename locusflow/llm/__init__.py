"""Operators for preparing language-model training data.

Each module holds one operator: a function from DataFrames to DataFrames with its own
parameters, and a ``run_*`` function that applies it to the tables of a folder.
"""
