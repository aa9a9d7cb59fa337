"""Operators that turn raw text into training data: cleaning, de-duplication, scoring and mixing.

Every operator takes and returns DataFrames; `catalog` applies each to the
tables of a folder.  Nothing outside this package depends on it.
"""
