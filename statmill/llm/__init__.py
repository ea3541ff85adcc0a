"""Prepare text corpora for language model training: filtering, deduplication, mixing and packing.

Operators take a DataFrame with `doc_id` and `text` columns (`page_id` and `url` for URL filters).
Reporting operators return `doc_id` and their result columns. Filtering operators preserve the
input columns, regardless of their names. Null text is always treated as an empty string.
"""
