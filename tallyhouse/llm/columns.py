"""Shared helpers for reading text columns and adding results alongside arbitrarily named columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, inline, lit, make_valid_utf8


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def columns_except(df: DataFrame, names: Iterable[str] = ()) -> list[Column]:
    """Return the columns of `df` not in `names` (case-insensitive), quoted to allow special characters."""
    excluded = {name.lower() for name in names}
    return [
        col("`" + name.replace("`", "``") + "`")
        for name in df.columns
        if name.lower() not in excluded
    ]


def with_fields(
    df: DataFrame, struct_col: Column, field_names: Iterable[str]
) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names.

    The struct is evaluated once per row. With a plain projection, predicate pushdown would copy the expression into
    every filter that uses it.
    """
    return df.select(*columns_except(df, field_names), inline(array(struct_col)))
