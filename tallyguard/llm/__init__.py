"""Preparing text corpora for language-model training: scoring, deduplication, scans, tokens and formats."""
