"""Row numbering and top-k selection without shuffling a whole table into a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    from_json,
    isnotnull,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from tallyhouse.session import materialize, get_shuffle_partitions

Order = Sequence[Column | str]


def with_row_number(df: DataFrame, order_by: Order, output_col: str) -> DataFrame:
    """Add a gapless global row number starting at 1. Rows that tie on `order_by` get consecutive numbers.

    Rows are range-partitioned and sorted, and each partition is offset by the row count of those before it. The input
    partition id is the last range key, so even a very large group of tied rows is split across partitions.
    """
    sorted_df = materialize(
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(
            get_shuffle_partitions(df.sparkSession), *order_by, "_origin"
        )
        .sortWithinPartitions(*order_by)
        .select(
            *df.columns,
            spark_partition_id().alias("_range"),
            monotonically_increasing_id().alias("_serial"),
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(count("*"), F.min("_serial")).collect()
    )
    offsets = [0] * (partition_stats[-1]["_range"] + 1 if partition_stats else 1)
    preceding_rows = 0
    for partition_id, row_count, min_row_id in partition_stats:
        offsets[partition_id] = preceding_rows + 1 - min_row_id
        preceding_rows += row_count
    offset = from_json(lit(str(offsets)), "array<bigint>")[col("_range")]
    return sorted_df.select(*df.columns, (col("_serial") + offset).alias(output_col))


def top_ranked(
    df: DataFrame, order_by: Order, k: int, rank_col: str = "rank_no"
) -> DataFrame:
    """Return the top `k` rows, ranked from 1. Only the local top `k` rows of each partition are merged."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .select(row_number().over(Window.orderBy(*order_by)).alias(rank_col), "*")
    )


def top_per_group(
    df: DataFrame, by: Sequence[str], order_by: Order, k: int, rank_col: str = "rank_no"
) -> DataFrame:
    """Return the top `k` rows of each group, ranked from 1.

    Spark also applies the limit before the shuffle, so a skewed group shuffles only `k` rows per task.
    """
    return df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    ).filter(col(rank_col) <= k)


def flag_top(
    df: DataFrame, order_by: Order, k: int, key: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean column flagging the top `k` rows. `key` must be unique and non-null; `df` is scanned twice."""
    top_keys = df.orderBy(*order_by).limit(k).select(*key, lit(True).alias(flag_col))
    return df.join(broadcast(top_keys), list(key), "left").select(
        *df.columns, isnotnull(flag_col).alias(flag_col)
    )
