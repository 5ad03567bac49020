"""Preparation of language-model training data from a corpus of documents.

Each module holds one operator that takes and returns DataFrames; ``jobs`` has
the same operators as whole jobs over a folder of tables.
"""
