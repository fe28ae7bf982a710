"""Named queries: functions that take ``(spark, sf_dir)`` and read a directory of Parquet tables.

Where a query can be expressed in plain SQL, a ``*_SQL`` constant next to the function holds the
DuckDB equivalent. The library never runs that SQL; the tests use it as a reference implementation.
"""
