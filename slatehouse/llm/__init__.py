"""LLM training data preparation: language ID, cleaning, deduplication, token counting and packing.

Documents are DataFrames with ``doc_id`` and ``text`` columns. Nothing else in the library depends
on this package.
"""
