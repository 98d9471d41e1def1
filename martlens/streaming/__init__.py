"""Structured Streaming jobs that keep the marketplace metrics current as rows arrive."""
