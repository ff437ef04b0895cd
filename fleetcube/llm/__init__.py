"""Operators that prepare text corpora for language-model training.

Each module holds one operator on DataFrames plus the query that applies it to
the corpus tables of a folder (``documents``, ``pages``, ``conversations``,
``labels``, ``benchmark``).  Nothing else in the library imports this package.
"""
