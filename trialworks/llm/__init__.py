"""Preparation of language-model training data: selection, deduplication, mixing, packing and export."""
