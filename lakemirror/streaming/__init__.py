"""Structured Streaming jobs that write to a lake with exactly-once semantics."""
