"""Operators that prepare text corpora for training language models.

All operators read ``doc_id`` and ``text`` and ignore any other columns, regardless of name. Unless
documented otherwise, null text is treated as empty, null or duplicate ``doc_id`` values are passed
through like any other, and empty input produces an empty result.
"""
