"""Operators that turn a table of documents into training data for language models.

A document table has an integer `doc_id` column and a `text` column. Unless documented otherwise,
an operator adds its output columns and preserves every input row, including duplicates and null
ids. An output column replaces any input column of the same name; all others pass through unchanged.
"""
