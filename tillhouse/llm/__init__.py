"""Operators that prepare a text corpus for language-model training.

They take documents with an integer ``doc_id`` and a string ``text``. Each operator selects its
required columns first, so extra columns cannot cause name collisions.
"""
