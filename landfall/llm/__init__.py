"""Operators that prepare text corpora for training language models.

Nothing else in the library imports this package.  Each module holds one
operator, a function over DataFrames, and the query that applies it to a
folder of tables.
"""
