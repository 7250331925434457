"""Predefined queries. Each takes a session and a data directory, runs a report or a job, and returns a DataFrame.

Jobs write to a new directory under ``spark.checkpoint.dir``, then read their output back and return it. Most
queries have a matching ``<NAME>_SQL`` constant: an equivalent DuckDB query that the tests use as a reference.
"""
