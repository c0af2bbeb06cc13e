"""Table storage: plain Parquet, CSV and JSON directories on any file system Spark supports.

All writes are idempotent. Each table expects one writer at a time.
"""
