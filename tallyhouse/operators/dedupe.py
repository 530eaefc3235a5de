"""Deterministic deduplication to one row per key.

Rows are selected with an aggregate rather than a window, so partial aggregation removes each task's duplicates before
the shuffle and even a key with billions of duplicates causes no skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, expr, isnotnull, lit

from tallyhouse.functions.cleaning import replace_nan_with_null
from tallyhouse.operators.bloom import KeyBloomFilter
from tallyhouse.session import materialize_with_metrics

_KEY = "transactionid"

# Sort columns that determine the earliest row of a transaction.
DEDUPE_ORDER = ("transactiondt", "batch_no")


@dataclass(frozen=True)
class RepeatedIds:
    """A Bloom filter of duplicated transaction ids, and the total number of rows beyond the first for each id."""

    key_filter: KeyBloomFilter
    surplus_rows: int

    @classmethod
    def of(cls, raw_df: DataFrame) -> RepeatedIds:
        """Find duplicate ids with a single shuffle of the id column."""
        counts_df = (
            raw_df.filter(isnotnull(_KEY))
            .groupBy(_KEY)
            .count()
            .filter(col("count") > 1)
        )
        duplicates_df, metrics = materialize_with_metrics(
            counts_df, ids=count("*"), surplus=F.sum(col("count") - 1)
        )
        return cls(
            KeyBloomFilter.of(duplicates_df, _KEY, metrics["ids"]),
            metrics["surplus"] or 0,
        )


def total_order(df: DataFrame, order_by: Sequence[str]) -> list[str]:
    """Return a deterministic sort order: the `order_by` columns that exist, then the rest in schema order."""
    return [
        *(name for name in order_by if name in df.columns),
        *(name for name in df.columns if name not in order_by),
    ]


def first_per_key(
    df: DataFrame, key: str, order_by: Sequence[str] = (), **aggregates: Column
) -> DataFrame:
    """Return the first row for each non-null key by `total_order`, ascending with nulls last. NaN is treated as null.

    Named `aggregates` are computed over all rows of each key and added as columns.
    """
    sort_cols = [name for name in total_order(df, order_by) if name != key]
    sort_struct = expr(
        "struct({})".format(
            ", ".join(f"isnull(`{name}`), `{name}`" for name in sort_cols)
        )
    )
    return (
        replace_nan_with_null(df.filter(isnotnull(key)))
        .groupBy(key)
        .agg(
            F.min(sort_struct).alias("_first"),
            *(column.alias(name) for name, column in aggregates.items()),
        )
        .select(
            *(name if name == key else f"_first.`{name}`" for name in df.columns),
            *aggregates,
        )
    )


def dedupe_transactions(
    raw_df: DataFrame, duplicate_ids: RepeatedIds | None = None
) -> DataFrame:
    """Keep the earliest row per transaction id, with the id's row count in `copies`. Rows with a null id are dropped.

    Duplicates are rare, so only rows that match a Bloom filter of the duplicate ids are shuffled and sorted.
    """
    key_filter = (duplicate_ids or RepeatedIds.of(raw_df)).key_filter
    keyed_df = raw_df.filter(isnotnull(_KEY))
    unique_df = replace_nan_with_null(key_filter.others(keyed_df)).withColumn(
        "copies", lit(1)
    )
    return first_per_key(
        key_filter.suspects(keyed_df), _KEY, DEDUPE_ORDER, copies=count("*")
    ).unionByName(unique_df)


def head_sample(
    df: DataFrame, order_by: Sequence[str] = (), limit: int = 1000
) -> DataFrame:
    """Return a deterministic sample of the first `limit` rows by `total_order`, ascending with nulls last.

    A scan of only the first sort column finds a cutoff value, so full rows are read only up to that cutoff.
    """
    df, sort_cols = replace_nan_with_null(df), total_order(df, order_by)
    first_col = col(sort_cols[0])
    row_count, cutoff = (
        df.select(first_col)
        .dropna()
        .orderBy(first_col)
        .limit(limit)
        .agg(count("*"), F.max(first_col))
        .first()
    )
    candidates_df = df.filter(first_col <= cutoff) if row_count == limit else df
    return candidates_df.orderBy(*map(asc_nulls_last, sort_cols)).limit(limit)
