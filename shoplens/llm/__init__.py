"""Preparing language-model training data: cleaning, deduplication, search, tokens and packing."""
