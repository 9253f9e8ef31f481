"""Structured Streaming forms of the jobs.

Every query reads a log from its earliest record, checkpoints its read
position and state, and writes through an idempotent sink: a file sink, a
log folder whose batches are keyed by micro-batch id, or a versioned
current-state table whose version is the micro-batch id.
"""
