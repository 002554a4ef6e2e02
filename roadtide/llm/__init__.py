"""Corpus preparation for language model training: filtering, deduplication, mixing, tokenization.

Operators take a DataFrame of documents with `doc_id` and `text`. Unless documented otherwise, an
operator preserves all input rows (including duplicates) and columns, and adds its result columns.
An input column with the same name as a result column is replaced; all others are unchanged.
Null text is treated as an empty string, and an empty input produces an empty result.
"""
