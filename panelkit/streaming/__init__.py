"""Structured Streaming jobs that keep results current as feed rows arrive."""
