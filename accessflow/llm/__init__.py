"""Preparing text corpora for model training: filters, de-duplication, tokens.

Every operator takes and returns DataFrames; ``jobs`` applies each one to a
folder of tables.  Nothing outside this package imports it.
"""
