"""Batch jobs: each validates its options, reads its input and writes its tables."""
