"""Preparing text corpora for language-model training: extraction, deduplication, filtering,
redaction, tokenising and packing."""
