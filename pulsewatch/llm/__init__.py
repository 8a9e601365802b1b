"""Preparing text for language-model training: sharding, filtering, deduplication, tokens, packing."""
