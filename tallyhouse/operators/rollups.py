"""Single-pass aggregation at multiple grains, and period-over-period comparisons by calendar month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bool_or,
    col,
    inline,
    lit,
    struct,
    when,
)

from tallyhouse.functions.calendar import month_key

TOTAL = "total"


def aggregate_by_each_dimension(
    df: DataFrame,
    dimensions: Sequence[str],
    aggregates: Sequence[Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Aggregate overall and by each dimension, labelling rows with `dimension` and `dimension_value` (a string).

    Results are also grouped by the `within` columns. Without `within`, the total row is returned even if `df` is
    empty. This relies on an all-null placeholder row, so the aggregates must ignore nulls; `count("*")` does not.
    """

    def build_dimension_struct(dimension: str, value: Column) -> Column:
        return struct(
            lit(dimension).alias("dimension"),
            value.cast("string").alias("dimension_value"),
        )

    total_struct = build_dimension_struct(TOTAL, lit(None))
    exploded = df.select(
        "*",
        inline(
            array(
                total_struct,
                *(build_dimension_struct(name, col(name)) for name in dimensions),
            )
        ),
    )
    if not within:
        placeholder = df.sparkSession.range(1, numPartitions=1).select(
            inline(array(total_struct))
        )
        exploded = exploded.unionByName(placeholder, allowMissingColumns=True)
    return exploded.groupBy(*within, "dimension", "dimension_value").agg(*aggregates)


def with_prior_month_value(
    monthly: DataFrame, value_col: str, months_back: int, output_col: str
) -> DataFrame:
    """Return each month's `value_col` with its value `months_back` calendar months earlier, or null if missing.

    `monthly` must have one row per `month`, given as the first day of the month. Each row is exploded into its own
    month and the month `months_back` later, which avoids a self-join that would compute the input twice.
    """

    def build_month_struct(month: Column, is_current: bool) -> Column:
        return struct(
            month_key(month).alias("month_key"), lit(is_current).alias("is_own")
        )

    is_current_month = col("is_own")
    month_structs = array(
        build_month_struct(col("month"), True),
        build_month_struct(add_months("month", months_back), False),
    )
    return (
        monthly.select(value_col, inline(month_structs))
        .groupBy("month_key")
        .agg(
            F.max(when(is_current_month, col(value_col))).alias(value_col),
            F.max(when(~is_current_month, col(value_col))).alias(output_col),
            bool_or(is_current_month).alias("has_rows"),
        )
        .filter("has_rows")
        .drop("has_rows")
    )
