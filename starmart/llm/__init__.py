"""Operators that turn a raw text corpus into training data for language models.

Each module implements one DataFrame operator, and ``jobs`` applies each to a directory of Parquet tables. Unless
documented otherwise, an operator reads only the columns it names, treats null text as empty, returns a result for each
duplicate row, and returns an empty result for empty input. Nothing else in the library depends on this package.
"""
