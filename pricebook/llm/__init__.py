"""Operators for preparing text corpora: selection, deduplication, tokenization, packing and search."""
