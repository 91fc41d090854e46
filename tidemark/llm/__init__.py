"""Corpus preparation for language-model training: duplicates, filters, scans, tokens and packing."""
