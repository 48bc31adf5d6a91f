"""Corpus preparation for language model training: score, filter, deduplicate, mix and pack.

A documents DataFrame has at least the columns ``doc_id`` (long) and ``text``. Unless an operator
documents otherwise, words are delimited by ASCII whitespace, null text is treated as empty, and
an empty input produces an empty output. Extra columns, regardless of name, are ignored by
operators that return metrics and passed through by those that return documents.

Nothing else in glossmill imports this package.
"""
