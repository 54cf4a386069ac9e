"""Operators that prepare a text corpus for language-model training.

Each module holds one operator over a table of documents; ``jobs`` applies
them to a table folder.  Nothing else in the library imports this package.
"""
