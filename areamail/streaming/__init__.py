"""Structured Streaming jobs: vendor receipts and new-member increments."""
