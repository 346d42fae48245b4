"""Batch jobs that update stored tables. Each is safe to interrupt and rerun."""
