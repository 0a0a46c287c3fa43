"""Structured Streaming jobs that keep rollups current as rows arrive."""
