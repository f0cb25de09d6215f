"""Corpus preparation for language-model training: filters, near-duplicates, mixing, tokens, shards."""
