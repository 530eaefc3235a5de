"""Fraud and volume trends per card network.

Transactions are aggregated by day or month before any window function runs, so even the largest network's window
partition has only a few hundred rows, regardless of its transaction count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, isnotnull, lag, trunc

from tallyhouse.functions.calendar import month_key
from tallyhouse.functions.exact import (
    rounded_change_percent,
    rounded_percent,
    rounded_sum,
)
from tallyhouse.operators.ranking import flag_top
from tallyhouse.operators.risk import fraud_counts, with_txn_date
from tallyhouse.session import materialize


def daily_fraud(staged: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate transactions, frauds and volume by day and `group_cols`, dropping null dates. Supports streaming."""
    volume = rounded_sum("transaction_amt").alias("total_volume")
    return (
        _filter_dated_transactions(staged)
        .groupBy("txn_date", *group_cols)
        .agg(*fraud_counts(), volume)
    )


def rolling_fraud_rate(
    staged: DataFrame, days: int = 30, listed: int = 100
) -> DataFrame:
    """Compute each network's rolling fraud rate over `days` active days, and flag the latest `listed` rows.

    Days without transactions do not count towards the window, and each network's first rows use partial windows.
    """
    window = (
        Window.partitionBy("card_network")
        .orderBy("txn_date")
        .rowsBetween(1 - days, Window.currentRow)
    )
    txns_col = f"rolling_{days}d_txns"
    frauds_col = f"rolling_{days}d_frauds"
    rolling_totals = daily_fraud(staged, "card_network").select(
        "txn_date",
        "card_network",
        F.sum("total_transactions").over(window).alias(txns_col),
        F.sum("fraud_count").over(window).alias(frauds_col),
    )
    rates = materialize(
        rolling_totals.withColumn(
            f"rolling_{days}d_fraud_rate_pct", rounded_percent(frauds_col, txns_col, 4)
        )
    )
    sort_order = [desc("txn_date"), "card_network"]
    return flag_top(
        rates, sort_order, listed, ["txn_date", "card_network"], f"in_latest_{listed}"
    )


def mom_volume(staged: DataFrame) -> DataFrame:
    """Compute each network's month-over-month volume change, skipping any months without transactions."""
    monthly = (
        _filter_dated_transactions(staged)
        .groupBy(trunc("txn_date", "month").alias("month"), "card_network")
        .agg(
            count("*").alias("total_txns"),
            rounded_sum("transaction_amt").alias("total_volume"),
            F.sum("is_fraud").alias("fraud_count"),
        )
    )
    prev_volume = lag("total_volume").over(
        Window.partitionBy("card_network").orderBy("month")
    )
    return (
        monthly.select(
            month_key("month").alias("month_key"),
            *monthly.columns[1:],
            prev_volume.alias("prev_month_volume"),
        )
        .withColumn(
            "mom_volume_change_pct",
            rounded_change_percent("prev_month_volume", "total_volume", 2),
        )
        .orderBy("card_network", "month_key")
    )


def _filter_dated_transactions(staged: DataFrame) -> DataFrame:
    return with_txn_date(staged).filter(isnotnull("txn_date"))
