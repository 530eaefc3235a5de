"""Backtest how well the suppression list predicts fraud, evaluating each batch against the list from all prior batches.

The lists are never materialized. A segment's eligibility depends only on its fraud rate and the number of segments at
each rate, so it is enough to track that histogram across batches. Transactions are scanned once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnull,
    lag,
    lead,
    lit,
    sequence,
    sqrt,
    stack,
    struct,
    try_divide,
    when,
)

from tallyhouse.functions import bands
from tallyhouse.operators.joins import skew_safe_join
from tallyhouse.operators.ranking import with_row_number
from tallyhouse.operators.risk import SEGMENT_KEYS, has_segment, z_score
from tallyhouse.operators.staging import stg_transactions
from tallyhouse.session import materialize


def suppression_backtest(raw_df: DataFrame) -> DataFrame:
    """Count listed segments, transactions and frauds by batch and the eligibility in effect when the batch arrived.

    Transactions from unlisted segments are reported as Unknown.
    """
    segment_cols = (when(has_segment(), col(key)).alias(key) for key in SEGMENT_KEYS)
    counts_df = materialize(
        stg_transactions(raw_df, carry=["batch_no"])
        .groupBy("batch_no", *segment_cols)
        .agg(
            count("*").alias("total_transactions"),
            F.sum("is_fraud").alias("fraud_count"),
        )
    )
    steps_df = with_row_number(
        counts_df.select("batch_no").distinct(), ["batch_no"], "step"
    )
    histograms_df = _build_rate_histograms(
        skew_safe_join(counts_df, steps_df, ["batch_no"]), last_step=steps_df.count()
    )

    metric_cols = ("listed_segments", "total_transactions", "fraud_count")
    grouped = _with_eligibility(histograms_df).groupBy("step", "campaign_eligibility")
    totals_df = grouped.agg(
        F.max("batch_no").alias("batch_no"),
        *(F.sum(name).alias(name) for name in metric_cols),
    )
    fraud_rate = 100.0 * col("fraud_count") / col("total_transactions")
    return totals_df.filter(col("total_transactions") > 0).select(
        "batch_no",
        "campaign_eligibility",
        *metric_cols,
        fraud_rate.alias("fraud_rate_pct"),
    )


def _build_rate_histograms(counts_df: DataFrame, last_step: int) -> DataFrame:
    """Count `listed_segments` and their new transactions and frauds by `step` and prior cumulative fraud `rate`."""
    window = Window.partitionBy(*SEGMENT_KEYS).orderBy("step")
    running_rate = when(
        has_segment(),
        F.sum("fraud_count").over(window) / F.sum("total_transactions").over(window),
    )
    rates_df = counts_df.withColumn("after", running_rate).withColumn(
        "before", lag("after").over(window)
    )

    # Attribute a batch's counts to the segment's previous rate; its updated rate takes effect from the next step.
    current_step = col("step")
    next_step = col("step") + 1
    null_cols = [lit(None)] * 3
    events = stack(
        lit(3),
        *(
            "before",
            current_step,
            lit(0),
            "batch_no",
            "total_transactions",
            "fraud_count",
        ),
        *("before", next_step, lit(-1), *null_cols),
        *("after", next_step, lit(1), *null_cols),
    ).alias("rate", "changed", "moved", "batch_no", "total_transactions", "fraud_count")
    batch_totals = struct(
        F.max("batch_no"), F.sum("total_transactions"), F.sum("fraud_count")
    ).cast("struct<batch_no: bigint, total_transactions: bigint, fraud_count: bigint>")
    grouped = rates_df.select(events).groupBy("rate", "changed")
    changes_df = grouped.agg(
        F.sum("moved").alias("moved"), batch_totals.alias("arrived")
    )

    rate_window = Window.partitionBy("rate").orderBy("changed")
    intervals_df = changes_df.filter(col("changed") <= last_step).withColumns(
        {
            "listed_segments": when(isnull("rate"), 0).otherwise(
                F.sum("moved").over(rate_window)
            ),
            "until": lead("changed", default=last_step + 1).over(rate_window) - 1,
        }
    )
    end_step = when(col("listed_segments") > 0, col("until")).otherwise(col("changed"))
    exploded_df = intervals_df.withColumn(
        "step", explode(sequence("changed", end_step))
    )
    histograms_df = exploded_df.withColumn(
        "arrived", when(col("step") == col("changed"), col("arrived"))
    )
    return histograms_df.select("step", "rate", "listed_segments", "arrived.*")


def _with_eligibility(histograms_df: DataFrame) -> DataFrame:
    window = Window.partitionBy("step")
    rate = col("rate")
    segment_count = col("listed_segments")
    listed_rate = when(segment_count > 0, rate)
    stats_df = histograms_df.withColumns(
        {
            "mean": try_divide(
                F.sum(segment_count * rate).over(window),
                F.sum(segment_count).over(window),
            ),
            "rates_differ": F.min(listed_rate).over(window)
            < F.max(listed_rate).over(window),
        }
    )
    sum_squares = F.sum(segment_count * (rate - col("mean")) ** 2).over(window)
    stddev = when(
        col("rates_differ"),
        sqrt(try_divide(sum_squares, F.sum(segment_count).over(window) - 1)),
    )
    scored_df = stats_df.withColumn("z_score", z_score(rate, col("mean"), stddev))
    eligibility = when(isnull(rate), bands.UNKNOWN_BAND).otherwise(
        bands.eligibility(bands.risk_band("z_score"))
    )
    return scored_df.withColumn("campaign_eligibility", eligibility)
