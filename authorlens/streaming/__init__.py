"""Structured Streaming and incremental jobs over commit rows."""
