"""Readers and writers: Parquet tables, CSV files, call files, JSON pages and the warehouse."""
