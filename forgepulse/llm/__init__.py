"""Preparation of language-model training data: counting, cleaning, deduplicating, packing and writing texts."""
