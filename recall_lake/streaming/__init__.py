"""Structured Streaming jobs over arriving bronze batches."""
