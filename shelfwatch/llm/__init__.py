"""Operators that prepare a text corpus for training language models.

They read only the documented input columns, so extra columns may have any name.
Nothing else in the library depends on this package.
"""
