"""Read and parse semicolon-delimited call files, each with its own header and column order.

Files are processed as a table of lines (`file_id`, `line_no`, `line`), so one large file parallelizes as well as many
small ones.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    count,
    get,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    replace,
    substr,
    transform,
    translate,
    when,
)

from tallyhouse.functions.bands import map_values
from tallyhouse.functions.cleaning import parse_as
from tallyhouse.operators.joins import skew_safe_join
from tallyhouse.session import materialize
from tallyhouse.sources import files, schemas
from tallyhouse.sources.delimited import RESERVED_COLUMN_RENAMES


def read_call_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw call lines from a `.parquet` table or text files. For text files, `file_id` is the file path."""
    files.require_path_exists(spark, path)
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(schemas.to_ddl(schemas.CAMPAIGN_LINES)).parquet(path)

    lines = materialize(
        spark.read.text(path).select(
            col("_metadata.file_path").alias("file_id"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("serial"),
            col("value").alias("line"),
        )
    )
    blocks = lines.groupBy("file_id", "block").agg(
        count("*").alias("lines"), F.min("serial").alias("first_serial")
    )
    prior_line_count = F.sum("lines").over(
        Window.partitionBy("file_id").orderBy("block")
    ) - col("lines")
    block_offsets = blocks.select(
        "file_id", "block", (prior_line_count + 1 - col("first_serial")).alias("shift")
    )
    lines_with_offsets = skew_safe_join(lines, block_offsets, ["file_id", "block"])
    return lines_with_offsets.select(
        "file_id", (col("serial") + col("shift")).alias("line_no"), "line"
    )


def parse_call_lines(
    lines: DataFrame, types: schemas.Columns = schemas.CAMPAIGNS, sep: str = ";"
) -> DataFrame:
    """Parse each non-empty line after the header into a typed record with its `file_id`.

    Fields are resolved by name from each file's header, and unknown fields are ignored. Missing fields, empty fields
    and numbers invalid for the declared type become null. If a file has no header, all of its fields are null.
    """
    column_names = transform(
        _split_fields(sep), lambda field: _sanitize_column_name(_unquote(field))
    )
    headers = lines.filter(col("line_no") == 1).withColumn("names", column_names)
    position_cols = (
        (array_position("names", name) - 1).cast("int").alias(f"{name}_at")
        for name in types
    )
    header_positions = headers.select("file_id", *position_cols)

    records = lines.filter((col("line_no") != 1) & (col("line") != ""))
    tokenized = skew_safe_join(
        records, header_positions, ["file_id"], "left"
    ).withColumn("fields", _split_fields(sep))
    raw_cols = (_unquote(get("fields", f"{name}_at")).alias(name) for name in types)
    typed_cols = {name: parse_as(col(name), dtype) for name, dtype in types.items()}
    return tokenized.select("file_id", *raw_cols).withColumns(typed_cols)


def _split_fields(sep: str) -> Column:
    """Split `line` into any number of fields. Quoted fields keep their opening quote but may lack the closing one."""
    escaped_sep = re.escape(sep)
    field_pattern = rf"""{escaped_sep}("(?:[^"]++|""|"(?!{escaped_sep}|\z))*+|[^{escaped_sep}]*+)"?"""
    return regexp_extract_all(concat(lit(sep), "line"), lit(field_pattern))


def _unquote(field: Column) -> Column:
    return when(
        field.startswith('"'), replace(substr(field, lit(2)), lit('""'), lit('"'))
    ).otherwise(field)


def _sanitize_column_name(field: Column) -> Column:
    return coalesce(
        map_values(field, RESERVED_COLUMN_RENAMES), translate(field, ".", "_")
    )
