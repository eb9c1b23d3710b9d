"""Read-only analytical queries: each takes ``(spark, tables)`` and returns a DataFrame.

Each ``*_sql`` module holds the equivalent DuckDB reference queries, which the tests compare
with the Spark results.
"""
