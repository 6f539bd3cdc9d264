"""Preparation of text corpora for language-model training: filtering, deduplication, tokens, shards and search."""
