"""Incremental landing of the feeds with Structured Streaming."""
