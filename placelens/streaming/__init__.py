"""Restartable incremental jobs built on Structured Streaming."""
