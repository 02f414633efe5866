"""Structured Streaming and incremental jobs over the raw table."""
