"""Prepare text corpora for training language models: filter, deduplicate, redact, mix, tokenise and archive.

Operators take DataFrames and return a DataFrame. Those that add columns preserve all input rows, including duplicates
and nulls, and all other columns; an existing column with the same name as an output column is overwritten. Empty
input produces empty output. Nothing else in gridclime depends on this package.
"""
