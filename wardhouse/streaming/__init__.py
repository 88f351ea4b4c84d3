"""Structured Streaming jobs that update a store incrementally, with exactly-once semantics across restarts."""
