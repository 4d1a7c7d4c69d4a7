"""Preparing text corpora for language-model training: deduplication, filtering, tokenizing and formatting."""
