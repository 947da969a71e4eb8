"""Preparing text corpora for language-model training: filters, near-duplicate removal, tokens."""
