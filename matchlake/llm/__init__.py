"""Operators that prepare a text corpus for language-model training.

Each module holds one operator on DataFrames; ``jobs`` applies them to the
landed ``documents`` and ``pages`` tables.  Nothing else in the library imports
this package.
"""
