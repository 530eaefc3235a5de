"""Predefined queries. Each takes a SparkSession and a directory of raw Parquet tables, and returns a DataFrame.

Queries that write tables use a new scratch warehouse in the shared directory; use `tallyhouse.jobs` to choose the
location. Each module has a matching `*_sql.py` with equivalent DuckDB SQL, which the tests use as a reference.
"""
