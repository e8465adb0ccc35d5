"""Incremental landing of extract files with Structured Streaming."""
