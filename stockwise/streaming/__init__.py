"""Incremental runs of the interfaces with Structured Streaming."""
