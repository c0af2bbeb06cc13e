"""Structured Streaming jobs that update tables incrementally as data arrives.

The jobs do not use watermarks: tickets can arrive weeks late or have dates that are off by decades,
and neither may cause a record to be dropped. Deduplication keeps the record with the lowest
``ingest_seq``, which can arrive in a later batch than its duplicates. State is therefore kept in
tables rather than the state store, and writes are keyed by batch ID so that replays are idempotent.
"""
