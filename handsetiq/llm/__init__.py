"""Preparing text corpora for language-model training: filtering, deduplication, mixing, packing and storage.

Nothing else in the library imports this subpackage. Operators take DataFrames
and column names; ``queries`` holds the ready-to-run jobs over a folder of tables.
"""
