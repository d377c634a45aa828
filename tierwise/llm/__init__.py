"""Operators that turn a corpus of documents into training data for language models.

Documents have an integer ``doc_id`` and a ``text`` column. Unless an operator says otherwise, words
are delimited by ASCII whitespace, and null text is treated as an empty string. Extra columns are
passed through or ignored; an output column replaces any input column with the same name.
"""
