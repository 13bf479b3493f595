"""Operators that prepare text, pages, chats and embeddings as training data for language models.

Each operator is a DataFrame transformation in its own module; `queries` applies them to the
tables in a data directory. Nothing else in the library depends on this package.
"""
