"""Corpus preparation for training language models: filters, deduplication, extraction, scoring, archives."""
