"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents (``doc_id``, ``text``,
``source`` ...) or web pages; ``queries`` applies them to whole tables.
"""
