"""Operators that clean and prepare text for training language models.

Each module holds one operator over DataFrames of texts or web pages; ``queries`` applies
them to the tables of a folder.  Nothing else in the library depends on this package.
"""
