"""Join device records to transactions and report the join's effect on the row count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnotnull, lit, when

from tallyhouse.functions.cleaning import MISSING_TEXT, fill_sentinels
from tallyhouse.operators.dedupe import RepeatedIds, dedupe_transactions, first_per_key
from tallyhouse.operators.joins import measure_for_broadcast, skew_safe_join
from tallyhouse.sources import schemas

KEY = "transactionid"


def enrich_identity(
    transactions: DataFrame, identity: DataFrame, *, read_once: bool = False
) -> DataFrame:
    """Left join transactions to their identity rows. Ids duplicated on both sides fan out many-to-many.

    Set `read_once` when transactions are cheaper to materialize than to rescan, such as those parsed from text.
    """
    return skew_safe_join(transactions, identity, [KEY], "left", costly_left=read_once)


def enrich_identity_deduplicated(
    transactions: DataFrame,
    identity: DataFrame,
    duplicate_ids: RepeatedIds | None = None,
) -> DataFrame:
    """Deduplicate both sides by transaction id, left join them, and fill all nulls with sentinel values.

    The join key is unique after deduplication, so no skew handling is needed.
    """
    devices, can_broadcast = measure_for_broadcast(first_per_key(identity, KEY))
    deduplicated = dedupe_transactions(transactions, duplicate_ids).drop("copies")
    return fill_sentinels(
        deduplicated.join(
            devices.hint("broadcast" if can_broadcast else "merge"), KEY, "left"
        )
    )


def fraud_by_device(staged: DataFrame, identity: DataFrame) -> DataFrame:
    """Count transactions and frauds by device type and browser, using only each transaction's first identity row."""
    columns = list(schemas.TXN_IDENTITY)
    # Prune the columns after the last output column: they cannot affect which values deduplication keeps.
    devices = first_per_key(
        identity.select(*columns[: columns.index("devicetype") + 1]), KEY
    ).select(
        col(KEY).alias("transaction_id"),
        lit(True).alias("has_identity"),
        "devicetype",
        "id_31",
    )
    grouped = skew_safe_join(
        staged.select("transaction_id", "is_fraud"), devices, ["transaction_id"], "left"
    ).groupBy(
        isnotnull("has_identity").alias("has_identity"),
        coalesce("devicetype", lit(MISSING_TEXT)).alias("device_type"),
        coalesce("id_31", lit(MISSING_TEXT)).alias("browser"),
    )
    counts = grouped.agg(
        count("*").alias("total_transactions"), F.sum("is_fraud").alias("fraud_count")
    )
    return counts.withColumn(
        "fraud_rate_pct", 100.0 * col("fraud_count") / col("total_transactions")
    )


def identity_join_stats(transactions: DataFrame, identity: DataFrame) -> DataFrame:
    """Return one row of join statistics: `source_rows`, `matched_rows`, `multiplied_ids`, `orphan_identity_rows`."""
    all_keys = transactions.select(KEY, lit(True).alias("is_payment")).union(
        identity.select(KEY, lit(False))
    )
    key_counts = all_keys.groupBy(KEY).agg(
        count_if("is_payment").alias("payments"),
        count_if(~col("is_payment")).alias("devices"),
    )
    payment_count = col("payments")
    device_count = col("devices")
    is_matched = isnotnull(KEY) & (payment_count > 0) & (device_count > 0)
    return key_counts.agg(
        F.sum(payment_count).alias("source_rows"),
        F.sum(when(is_matched, payment_count)).alias("matched_rows"),
        count_if(is_matched & (device_count > 1)).alias("multiplied_ids"),
        F.sum(when(~is_matched, device_count)).alias("orphan_identity_rows"),
    ).fillna(0)
