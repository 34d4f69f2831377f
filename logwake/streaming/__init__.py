"""Structured Streaming jobs that consume the message topic. Each job returns its running queries."""
