"""Preparing text for language-model training: deduplication, filtering, scoring, encoding and packing."""
