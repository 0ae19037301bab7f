"""Corpus preparation for language model training: filtering, deduplication, search, tokenization and packing.

Document operators read only the integer `doc_id` and the `text` column, so other input columns cannot collide
with internal ones. Null text is treated as empty. Nothing else in the library depends on this package.
"""
