"""Corpus preparation for training language models: cleaning, deduplication, filtering and packing."""
