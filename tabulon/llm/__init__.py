"""Operators that prepare text for training language models: cleaning, deduplication, tokens."""
