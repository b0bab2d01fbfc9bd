"""Structured Streaming helpers: deduplication state, runs, sinks and reports."""
