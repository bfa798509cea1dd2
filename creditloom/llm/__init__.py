"""Operators that prepare a text corpus for training language models.

They take a table with the columns `doc_id` and `text`. Nothing else in the library depends on them.
"""
