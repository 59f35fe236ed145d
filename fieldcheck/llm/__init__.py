"""Operators that turn a table of documents into training data for language models.

Each takes and returns DataFrames. Documents have a ``text`` column and, where a row identifier is
needed, an integer ``doc_id``. Nothing else in the library depends on this subpackage.
"""
