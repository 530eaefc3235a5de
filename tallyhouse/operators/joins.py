"""An equi-join that handles skewed join keys when the right side is too large to broadcast."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tallyhouse.session import (
    materialize,
    materialize_with_metrics,
    get_shuffle_partitions,
)

_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")
_SALT_COLUMNS = ("_left_salt", "_right_salt")
_BYTE_UNITS = {"": 1, "k": 2**10, "m": 2**20, "g": 2**30, "t": 2**40, "p": 2**50}


def skew_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    costly_left: bool = False,
) -> DataFrame:
    """Return the same rows as `left.join(right, keys, how)`, for inner, left, semi and anti joins.

    The right side is materialized and its size estimated. If it fits `spark.sql.autoBroadcastJoinThreshold` it is
    broadcast, which avoids shuffling the left side. Otherwise rows are counted per key on both sides, and each key
    whose input or output would overload a task is salted in proportion to its share of the rows. That scans the left
    side twice, so set `costly_left` to materialize it first in that case.
    """
    if how not in _JOIN_TYPES:
        raise ValueError(f"Join type must be one of {_JOIN_TYPES}, not {how!r}")
    keys = list(keys)
    for key in keys:
        right = right.filter(isnotnull(key))
    if how in ("left_semi", "left_anti"):
        right = right.select(*keys).distinct()

    right, can_broadcast = measure_for_broadcast(right)
    if can_broadcast:
        return left.join(broadcast(right), keys, how)
    return _salted_join(materialize(left) if costly_left else left, right, keys, how)


def measure_for_broadcast(df: DataFrame) -> tuple[DataFrame, bool]:
    """Compute `df` once, and tell whether its rows fit `spark.sql.autoBroadcastJoinThreshold`."""
    df, metrics = materialize_with_metrics(df, size=F.sum(_estimate_row_bytes(df)))
    return df, (metrics["size"] or 0) <= _get_broadcast_threshold(df.sparkSession)


def _salted_join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Join with two-sided salting, splitting each hot key into one bucket per (left salt, right salt) pair."""
    salt_factors, metrics = materialize_with_metrics(
        _compute_salt_factors(left, right, keys), keys=count("*")
    )
    if not metrics["keys"]:
        return left.join(right.hint("merge"), keys, how)

    salted_left = _add_salt_columns(
        left, keys, salt_factors, own="_left", other="_right"
    ).drop("_left_ways")
    salted_right = _add_salt_columns(
        right, keys, salt_factors, own="_right", other="_left"
    ).drop("_left_ways", "_right_ways")
    joined = salted_left.join(
        salted_right.hint("merge"),
        [*keys, *_SALT_COLUMNS],
        "left" if how == "left_anti" else how,
    )
    if how == "left_anti":
        joined = joined.filter(isnull("_right_present") & (col("_right_ways") == 1))
    elif how == "left":
        # A key salted on the right always has a match, so drop left replicas whose salt bucket has no right rows.
        joined = joined.filter(isnotnull("_right_present") | (col("_right_ways") == 1))
    return joined.drop(*_SALT_COLUMNS, "_right_ways", "_left_present", "_right_present")


def _compute_salt_factors(
    left: DataFrame, right: DataFrame, keys: list[str]
) -> DataFrame:
    """Return the hot keys and the number of salt buckets for each side.

    A key is hot if it has over half a task's share of the left, right or joined rows. The number of hot keys is
    therefore less than six times the number of shuffle partitions.
    """
    target_buckets = 2 * get_shuffle_partitions(left.sparkSession)
    join_key = struct(*keys).alias("_key")
    all_keys = left.select(join_key, lit(True).alias("is_left")).union(
        right.select(join_key, lit(False))
    )
    input_counts = all_keys.groupBy("_key").agg(
        count_if("is_left").alias("left"), count_if(~all_keys.is_left).alias("right")
    )
    key_counts, totals = materialize_with_metrics(
        input_counts.withColumn("joined", col("left").cast("double") * col("right")),
        **{name: F.sum(name) for name in ("left", "right", "joined")},
    )
    buckets = {
        name: col(name) * target_buckets / max(total or 0, target_buckets)
        for name, total in totals.items()
    }
    # For a given number of output buckets, salt factors proportional to each side's row count minimize replication.
    balanced_factor = least(
        buckets["joined"],
        sqrt(try_divide(buckets["joined"] * col("left"), col("right"))),
    )
    left_factor = ceil(greatest(buckets["left"], balanced_factor, lit(1)))
    right_factor = least(
        ceil(greatest(buckets["right"], buckets["joined"] / left_factor)), col("right")
    )
    salt_factors = key_counts.select(
        "_key",
        left_factor.cast("int").alias("_left_ways"),
        greatest(right_factor, lit(1)).cast("int").alias("_right_ways"),
    )
    return salt_factors.filter(greatest("_left_ways", "_right_ways") > 1)


def _add_salt_columns(
    df: DataFrame, keys: list[str], salt_factors: DataFrame, own: str, other: str
) -> DataFrame:
    """Assign each row one salt for its own side and replicate it across all salts of the other side.

    Each task assigns a hot key's salts round-robin, which spreads even identical rows in the same partition. Rows are
    first sorted by hash, so the assignment is deterministic on retry. The partition count is explicit, because
    identical rows compress so well that Spark would otherwise coalesce the partitions again.
    """
    with_factors = df.withColumn("_key", struct(*keys)).join(
        broadcast(salt_factors), "_key", "left"
    )
    is_hot = isnotnull("_left_ways")
    row_hash = xxhash64(struct("*").cast("string"))
    sorted_df = with_factors.withColumn(
        "_order", when(is_hot, struct("_key", row_hash))
    ).sortWithinPartitions("_order")
    round_robin_index = monotonically_increasing_id() + F.hash(spark_partition_id())
    salted = sorted_df.fillna(1, ["_left_ways", "_right_ways"]).withColumns(
        {
            f"{own}_present": lit(True),
            f"{own}_salt": pmod(round_robin_index, col(f"{own}_ways")).cast("int"),
        }
    )
    replicated = salted.withColumn(
        f"{other}_salt", explode(sequence(lit(0), col(f"{other}_ways") - 1))
    )
    return replicated.drop("_key", "_order").repartition(
        get_shuffle_partitions(df.sparkSession), *keys, *_SALT_COLUMNS
    )


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the size of a row in a hash table, in bytes."""
    size = lit(8 * (len(df.columns) + 3)).cast("bigint")
    for name, dtype in df.dtypes:
        if dtype.startswith(("string", "binary", "array", "map", "struct")):
            size += coalesce(octet_length(df[name].cast("string")), lit(0))
    return size


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)\s*([kmgtp]?)b?", setting).groups()
    return int(amount) * _BYTE_UNITS[unit]
