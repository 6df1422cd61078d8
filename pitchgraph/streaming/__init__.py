"""Structured Streaming jobs that keep the graph table up to date as raw rows arrive."""
