"""acctflow: account-activity analytics on Apache Spark.

Batch and Structured Streaming jobs over raw message logs of bank
transactions: validation and quarantine of JSON payloads, lifetime and
windowed customer totals (as current tables or per-record changelogs),
category-code enrichment from a changing lookup log, and publishing of
results back to log folders with the byte layouts downstream readers
expect.
"""

__all__ = ["schemas", "session"]
