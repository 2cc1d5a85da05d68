"""Structured Streaming into stored tables, with exactly-once semantics across restarts."""
