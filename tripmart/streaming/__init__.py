"""Structured Streaming versions of ingestion and the marts.

Every stream keeps its progress in a checkpoint folder, so a stopped job
restarts where it left off. Results that change as rows arrive (grouped
counts and sums) are written per micro-batch, keyed by batch id; a replayed
batch rewrites its own folder, and readers take the latest value per key.
"""
