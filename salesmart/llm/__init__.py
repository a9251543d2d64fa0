"""Preparation of text corpora for language-model training: filters, deduplication, token files."""
