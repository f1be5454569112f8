"""Preparing text for language-model training: search, filters, deduplication, mixing and packing."""
