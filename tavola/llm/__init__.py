"""Operators that prepare text and vectors for training language models.

Each module holds one operator with its own general interface and a ``*_at`` entry point
over a folder of Parquet tables. Nothing else in the library imports this package.
"""
