"""Predefined queries. Each takes a SparkSession and a directory of Parquet tables, and returns a DataFrame.

Queries that run a job create a new data lake for it in the session's shared directory and read back its output.
Constants ending in ``_SQL`` are reference implementations in plain DuckDB SQL, which the tests compare results against.
"""
