"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a DataFrame interface and, at its end, the
query that applies it to the tables of a corpus folder (``documents``,
``pages``, ``embeddings``, ``benchmark``, ``labels``, ``conversations``).
"""
