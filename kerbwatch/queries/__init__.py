"""Predefined queries over a data directory, each a function ``(spark, data_dir) -> DataFrame``.

:mod:`kerbwatch.queries.inputs` describes the directory layout. Monetary amounts are computed
exactly and returned as doubles. Queries that write output use a new subdirectory of the session's
shared directory and return the data they read back. Each module has a ``<module>_sql`` counterpart
with equivalent DuckDB SQL, which the tests use as an independent reference implementation.
"""
