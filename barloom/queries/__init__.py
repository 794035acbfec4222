"""Predefined queries over a directory of input tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

A query that wraps a write job runs it in a new scratch directory and returns the written output. The ``*_sql``
modules hold equivalent DuckDB SQL, which the tests use as a reference.
"""
