"""Preparing text for language-model training: deduplication, filtering, mixing, tokens, search.

Each module holds one operator with a general interface, and a job that applies it to a folder of
Parquet tables.  Nothing else in the library imports this subpackage.
"""
