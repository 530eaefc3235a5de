"""Data profiling for raw tables: counts, rates, frequent values and distinct ratios."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnotnull,
    least,
    length,
    lit,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.functions.cleaning import replace_nan_with_null
from tallyhouse.functions.exact import percent, rounded_percent
from tallyhouse.operators.campaigns import count_raw_subscriptions

# 2^14 HyperLogLog buckets give a standard error of 0.8% in a few kilobytes per column.
_SKETCH_BITS = 14


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `row_count` for each `table_name`."""
    counts = (
        df.agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, counts)


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Return the `row_count` for each value of a column, including null."""
    return df.groupBy(column).agg(count("*").alias("row_count"))


def top_values(df: DataFrame, column: str, k: int = 5) -> DataFrame:
    """Return the `k` most frequent values of a column, breaking ties by ascending value."""
    return value_counts(df, column).orderBy(desc("row_count"), column).limit(k)


def raw_fraud_rate(transactions: DataFrame) -> DataFrame:
    """Return the percentage of labeled raw transactions that are fraudulent, as `fraud_rate_pct`."""
    return transactions.agg(
        rounded_percent(F.sum("isfraud"), count("isfraud"), 2).alias("fraud_rate_pct")
    )


def subscription_rate(calls: DataFrame) -> DataFrame:
    """Return the percentage of raw calls that led to a subscription, as `subscription_rate_pct`."""
    return calls.agg(
        percent(count_raw_subscriptions(), count("*")).alias("subscription_rate_pct")
    )


def verify_raw_load(transactions: DataFrame, calls: DataFrame) -> DataFrame:
    """Return the five post-load sanity checks as rows of `check_name`, `item` and `value`."""

    def format_check(
        df: DataFrame, name: Column, item: Column, value_col: str
    ) -> DataFrame:
        return df.select(
            name.alias("check_name"),
            item.alias("item"),
            col(value_col).cast("double").alias("value"),
        )

    table_counts = row_counts(
        {"campaign_rows": calls, "transaction_rows": transactions}
    )
    checks = [
        format_check(table_counts, col("table_name"), lit("all"), "row_count"),
        format_check(
            raw_fraud_rate(transactions),
            lit("fraud_rate_pct"),
            lit("all"),
            "fraud_rate_pct",
        ),
        format_check(
            top_values(transactions, "productcd"),
            lit("top_products"),
            col("productcd"),
            "row_count",
        ),
        format_check(
            value_counts(calls, "y"), lit("outcome_counts"), col("y"), "row_count"
        ),
    ]
    return reduce(DataFrame.unionByName, checks)


def unique_share_approx(df: DataFrame) -> DataFrame:
    """Compute exact null counts and approximate distinct counts per column in one scan, shuffling only sketches."""

    def profile_column(name: str) -> Column:
        sketch = hll_sketch_agg(when(isnotnull(name), xxhash64(name)), _SKETCH_BITS)
        return struct(
            lit(name).alias("column_name"),
            (count("*") - count(name)).alias("null_count"),
            count(name).alias("non_null_count"),
            least(hll_sketch_estimate(sketch), count(name)).alias("approx_distinct"),
        )

    stats = (
        replace_nan_with_null(df)
        .agg(array(*map(profile_column, df.columns)).alias("columns"))
        .select(inline("columns"))
    )
    return stats.withColumn(
        "unique_share", try_divide("approx_distinct", "non_null_count")
    )


def column_ranges(df: DataFrame) -> DataFrame:
    """Return each column's type, null and non-null counts, and min and max (numbers) or total length (strings)."""
    null_double = lit(None).cast("double")
    null_bigint = lit(None).cast("bigint")

    def profile_column(name: str, dtype: str) -> Column:
        is_string = dtype == "string"
        return struct(
            lit(name).alias("column_name"),
            lit(dtype).alias("stored_type"),
            (count("*") - count(name)).alias("null_count"),
            count(name).alias("non_null_count"),
            (null_double if is_string else F.min(name).cast("double")).alias(
                "min_value"
            ),
            (null_double if is_string else F.max(name).cast("double")).alias(
                "max_value"
            ),
            (zeroifnull(F.sum(length(name))) if is_string else null_bigint).alias(
                "total_chars"
            ),
        )

    return df.agg(
        array(*(profile_column(*column) for column in df.dtypes)).alias("columns")
    ).select(inline("columns"))
