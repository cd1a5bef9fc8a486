"""Operators that prepare text for training language models.

Each module holds one operator over documents, web pages or conversations. Nothing
else in the library imports this package, so it can be left out of an installation.
"""
