"""Preparation of text corpora for training language models: scoring, filtering, de-duplication, privacy, packing."""
