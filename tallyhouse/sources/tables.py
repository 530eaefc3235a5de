"""Read raw Parquet tables stored as `NAME.parquet` or `NAME` in a data directory, such as a warehouse's raw layer."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.errors import MissingInputError
from tallyhouse.sources import files, schemas
from tallyhouse.sources.releases import ReleaseStore


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table exists in `data_dir`."""
    return _find_table_path(spark, data_dir, name) is not None


def get_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the table's path, raising `MissingInputError` if it is not found in `data_dir`."""
    path = _find_table_path(spark, data_dir, name)
    if path is None:
        raise MissingInputError(f"Table {name} not found in {data_dir}")
    return path


def resolve_published_dir(spark: SparkSession, directory: str) -> str | None:
    """Return the current release path, falling back to `directory` if it contains unversioned data, or else None."""
    names = files.list_dir(spark, directory)
    has_unversioned_data = any(
        not (name.isdigit() or name.startswith(("_", "."))) for name in names
    )
    return ReleaseStore(spark, directory).current() or (
        directory if has_unversioned_data else None
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema, avoiding schema inference."""
    return spark.read.schema(schemas.to_ddl(schemas.TABLES[name])).parquet(
        get_table_path(spark, data_dir, name)
    )


def read_available_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Read the named raw tables, skipping any that are missing from `data_dir`."""
    return {
        name: read_table(spark, data_dir, name)
        for name in names
        if has_table(spark, data_dir, name)
    }


def read_table_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table with the schema inferred from its files, so data quality checks can detect missing columns."""
    return spark.read.parquet(get_table_path(spark, data_dir, name))


def _find_table_path(spark: SparkSession, data_dir: str, name: str) -> str | None:
    parquet_path = f"{data_dir}/{name}.parquet"
    return (
        parquet_path
        if files.exists(spark, parquet_path)
        else resolve_published_dir(spark, f"{data_dir}/{name}")
    )
