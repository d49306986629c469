"""Operators for preparing language-model training data.

Each module holds one operator: a function from DataFrames to a DataFrame, its numpy or Python
helpers that run inside Spark tasks, and the query that applies it to the stored tables.
"""
