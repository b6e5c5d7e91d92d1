"""Structured Streaming jobs that keep keyed tables current as statements arrive."""
