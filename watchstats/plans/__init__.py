"""Predefined queries over a data directory. Each is a function of `(spark, data_dir)` that returns a DataFrame.

A data directory contains the tables described in `watchstats.sources.datasets`. Queries that write their result take an
`output` path; without one they write to scratch storage that lasts for the lifetime of the Spark application.

Where a query can be expressed in SQL, `sql/<query>.sql` provides a DuckDB reference implementation, written for clarity
rather than scale. The tests compare each query's output with its reference SQL.
"""
