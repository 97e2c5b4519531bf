"""Idempotent sinks. Files are published atomically under a commit ID and never overwritten."""
