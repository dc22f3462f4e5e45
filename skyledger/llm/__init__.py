"""Preparing text corpora for language-model training.

Each module holds one operator on a table of documents (``doc_id``, ``text``
and, where it matters, ``source``); ``queries`` applies them to whole stored
tables.  Nothing outside this package imports it.
"""
