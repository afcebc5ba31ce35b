"""Preparation of text corpora for language-model training: tokens, duplicates, quality, packing, search."""
