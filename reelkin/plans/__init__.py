"""Batch jobs.

A job is a function ``job(spark, data, ...)`` that returns a DataFrame. ``data`` is a directory of
Parquet tables or a mapping from table names to DataFrames. Jobs that write files take ``out``,
the output directory, and jobs that quarantine invalid input take ``strict`` to fail instead.

Each job module has a companion ``*_sql`` module of DuckDB reference queries, which the tests use
to compute expected results.
"""
