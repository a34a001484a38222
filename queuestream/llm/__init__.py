"""Preparation of training data: cleaning, deduplication, mixing, search, encoding and archives."""
