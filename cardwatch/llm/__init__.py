"""Preparation of text corpora for language-model training: extraction,
filtering, deduplication, mixing, sharding, tokenisation and search.

Nothing else in the library imports this subpackage.
"""
