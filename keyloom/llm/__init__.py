"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. An operator either adds columns to its input,
replacing any of the same name, or reads only those two columns. Invalid UTF-8 bytes are decoded as U+FFFD.
"""
