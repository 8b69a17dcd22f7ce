"""Operators for preparing language-model training text: deduplication, filtering, mixing and encoding.

Every operator takes a DataFrame and column names, reads only the columns it is told to, and
returns a new DataFrame keyed by the identifier column, so other columns of the input never
clash with its results.
"""
