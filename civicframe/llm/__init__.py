"""Operators that prepare a text corpus for training language models.

Each module holds one operator as functions of DataFrames; ``queries`` applies
them to the ``documents`` and ``embeddings`` tables of a folder. Nothing else in
the library imports this subpackage.
"""
