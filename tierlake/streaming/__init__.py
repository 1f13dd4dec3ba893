"""Structured Streaming jobs: incremental landing and continuous formatting."""
