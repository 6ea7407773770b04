"""Operators that turn a raw text corpus into training data for language models.

Most take a DataFrame of documents with ``doc_id`` (bigint) and ``text`` columns. Null text is
treated as empty, ids may be null or duplicated, and extra columns never cause name collisions.
The rest of the library doesn't depend on this package.
"""
