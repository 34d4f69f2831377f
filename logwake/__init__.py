"""Batch and streaming analytics for web-server logs on PySpark."""
