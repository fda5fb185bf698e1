"""Corpus preparation for language-model training: packing, scoring, deduplication, privacy and quality."""
