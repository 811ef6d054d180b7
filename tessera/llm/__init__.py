"""Operators that prepare text for training language models: filters, deduplication, tokenising and scoring."""
