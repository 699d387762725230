"""Operators that prepare a text corpus for training language models.

Each module implements one operator, and ``queries`` applies them to the corpus tables. The rest of
the library does not depend on this package.
"""
