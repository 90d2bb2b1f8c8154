"""Structured Streaming operators and the runner that keeps their results."""
