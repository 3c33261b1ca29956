"""Preparation of text for training language models.

Each module holds one operator, a function from DataFrames to a DataFrame,
and the job that applies it to a table folder.
"""
