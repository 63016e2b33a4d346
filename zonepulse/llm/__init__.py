"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame with ``doc_id`` and ``text`` and ignores all other columns, regardless of name.
See the ``documents`` module for the shared rules on nulls, tie-breaking and duplicate rows.
"""
