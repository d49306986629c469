"""Whole jobs: each reads raw tables from a folder and returns a DataFrame.

Every job function takes ``(spark, root)`` where ``root`` is the folder that
holds the raw tables, plus keyword parameters with documented defaults.
"""
