"""Preparation of text corpora for training language models.

Each module holds one operator over a table of documents (or raw pages);
``queries`` applies them to whole stored tables. Nothing else in the library
imports this package.
"""
