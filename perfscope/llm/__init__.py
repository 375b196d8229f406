"""Preparation of text corpora for language-model training: filters,
near-duplicate removal, decontamination, tokenization and search."""
