"""Operators that prepare text corpora for training language models.

Each module holds one operator over DataFrames and, where a table layout is
fixed, the query of (spark, data_dir) that applies it to a whole stored table.
Nothing outside this package depends on it.
"""
