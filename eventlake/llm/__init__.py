"""Operators for preparing language-model training data.

Each module is one operator on DataFrames of documents, conversations or
vectors. Nothing else in the library depends on this package.
"""
