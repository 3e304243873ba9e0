"""Spark jobs, organized by domain.

In each package, the transformation modules take and return DataFrames, `queries` provides entry
points that take `(spark, data_dir)`, and `sql` holds independent DuckDB reference queries for
the tests.
"""
