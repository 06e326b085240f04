"""Preparing text corpora for language-model training.

Each module holds one operator over a table of documents (or web pages) and
says in its docstring what happens to nulls, empty texts, ties and repeated
rows.  Nothing else in the library imports this package.
"""
