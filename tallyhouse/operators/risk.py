"""Fraud risk scoring for customer segments, and the two marts derived from it.

Transactions have no customer id, so a segment (billing zip and card network) serves as a proxy for a customer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    rint,
    stddev_samp,
    try_divide,
    when,
)

from tallyhouse.functions import bands
from tallyhouse.functions.calendar import transaction_date
from tallyhouse.functions.cleaning import MISSING_TEXT, whole_digits
from tallyhouse.functions.exact import rounded_mean, rounded_percent, rounded_sum
from tallyhouse.operators.joins import skew_safe_join
from tallyhouse.session import materialize_with_metrics

SEGMENT_KEYS = ("billing_zip", "card_network")
DASHBOARD_KEYS = ("txn_date", "product_code", "card_network", "card_type", "risk_band")

# Sentinel values for an unknown card network.
UNKNOWN_NETWORKS = (MISSING_TEXT, "nan")


def has_segment() -> Column:
    """Return a predicate for staged transactions with a billing zip and a known card network."""
    return isnotnull("billing_zip") & ~col("card_network").isin(*UNKNOWN_NETWORKS)


def with_txn_date(staged: DataFrame) -> DataFrame:
    """Add the UTC date of each staged transaction as `txn_date`."""
    return staged.withColumn("txn_date", transaction_date("transaction_dt_seconds"))


def fraud_counts() -> list[Column]:
    """Return the `total_transactions`, `fraud_count` and `fraud_rate_pct` aggregates for staged transactions."""
    transaction_count = count("*")
    fraud_count = F.sum("is_fraud")
    return [
        transaction_count.alias("total_transactions"),
        fraud_count.alias("fraud_count"),
        rounded_percent(fraud_count, transaction_count, 4).alias("fraud_rate_pct"),
    ]


def segment_totals(
    staged: DataFrame, amounts: Sequence[str] = ("total_amt",)
) -> DataFrame:
    """Aggregate counts and the requested `amounts` (`total_amt`, `avg_amt`) per segment. Also supports streaming."""
    agg_funcs = {"total_amt": rounded_sum, "avg_amt": rounded_mean}
    amount_aggs = (
        agg_funcs[name]("transaction_amt", 2).alias(name) for name in amounts
    )
    return (
        staged.filter(has_segment())
        .groupBy(*SEGMENT_KEYS)
        .agg(*fraud_counts(), *amount_aggs)
    )


def assign_risk_bands(
    totals: DataFrame,
    frauds: str = "fraud_count",
    transactions: str = "total_transactions",
) -> DataFrame:
    """Add `risk_z_score` and `risk_band`, based on each segment's fraud rate relative to the mean across segments.

    Segments are weighted equally regardless of size. With one segment, or with all rates equal, the z-score is null and
    the band is Low. The mean and standard deviation are computed while the totals are materialized, so transactions
    are scanned once.
    """
    rate = try_divide(frauds, transactions)
    totals, metrics = materialize_with_metrics(
        totals,
        mean=avg(rate),
        deviation=when(F.min(rate) < F.max(rate), stddev_samp(rate)),
    )
    score = z_score(
        rate,
        lit(metrics["mean"]).cast("double"),
        lit(metrics["deviation"]).cast("double"),
    )
    return totals.withColumns(
        {"risk_z_score": F.round(score, 4), "risk_band": bands.risk_band(score)}
    )


def z_score(rate: Column, mean: Column, stddev: Column) -> Column:
    """Return the z-score of `rate`, or null if `stddev` is null or zero."""
    # Round off floating-point error, which depends on summation order and could push exactly 2 into the next band.
    return rint(try_divide(rate - mean, stddev) * 1e11) / 1e11


def customer_risk_profile(staged: DataFrame) -> DataFrame:
    """Compute each segment's totals, fraud rate, z-score and risk band."""
    return assign_risk_bands(segment_totals(staged, amounts=["total_amt", "avg_amt"]))


def segment_bands(staged: DataFrame) -> DataFrame:
    """Compute the risk profile without amount columns, for callers that only need counts and bands."""
    return assign_risk_bands(segment_totals(staged, amounts=[]))


def segment_eligibility(profile: DataFrame) -> DataFrame:
    """Rename profile columns to match the customer mart and add campaign eligibility. Amount columns are optional."""
    column_mapping = {
        "risk_z_score": "avg_risk_z_score",
        "fraud_count": "total_fraud_events",
        "total_amt": "total_transaction_value",
    }
    return profile.withColumnsRenamed(column_mapping).withColumn(
        "campaign_eligibility", bands.eligibility("risk_band")
    )


def mart_customer_360(profile: DataFrame) -> DataFrame:
    """Build the customer mart with each segment's risk, transaction totals and campaign eligibility."""
    metric_cols = [
        "avg_risk_z_score",
        "total_fraud_events",
        "total_transactions",
        "total_transaction_value",
    ]
    return segment_eligibility(profile).select(
        *SEGMENT_KEYS, *metric_cols, "risk_band", "campaign_eligibility"
    )


def roll_up_eligibility(
    profile: DataFrame, by: Sequence[str] = ("billing_zip",)
) -> DataFrame:
    """Roll up the customer mart to a coarser grain. Each group's highest risk band determines its eligibility."""
    rolled_up = profile.groupBy(*by).agg(
        count("*").alias("segment_count"),
        rounded_mean("risk_z_score", 4).alias("avg_risk_z_score"),
        F.sum("fraud_count").alias("total_fraud_events"),
        F.sum("total_transactions").alias("total_transactions"),
        rounded_sum("total_amt").alias("total_transaction_value"),
        bands.worst_band("risk_band").alias("risk_band"),
    )
    return rolled_up.withColumn("campaign_eligibility", bands.eligibility("risk_band"))


def transactions_with_risk(
    staged: DataFrame, profile: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Enrich each staged transaction with its segment's risk band, or Unknown if it has no segment.

    `profile` must be built from the same transactions, so that it covers all their segments. About 90% of segments are
    Low, so only the others are joined and unmatched segments default to Low.
    """
    columns = [
        "transaction_id",
        "txn_date",
        "product_code",
        "card_network",
        "card_type",
        "transaction_amt",
        "is_fraud",
    ]
    facts = with_txn_date(staged).select("billing_zip", *columns, *carry)
    elevated_risk = profile.filter(col("risk_band") != "Low").select(
        *SEGMENT_KEYS, "risk_band"
    )
    band = coalesce(
        "risk_band", when(has_segment(), "Low").otherwise(bands.UNKNOWN_BAND)
    )
    return skew_safe_join(facts, elevated_risk, SEGMENT_KEYS, "left").select(
        *columns, band.alias("risk_band"), *carry
    )


def mart_fraud_dashboard(
    staged: DataFrame, profile: DataFrame, avg_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate daily fraud metrics by product, network, card type and band, plus the mean of each of `avg_cols`."""
    return (
        transactions_with_risk(staged, profile, carry=avg_cols)
        .groupBy(*DASHBOARD_KEYS)
        .agg(
            *fraud_counts(),
            rounded_sum("transaction_amt").alias("total_volume"),
            rounded_mean("transaction_amt", 2).alias("avg_transaction_amt"),
            *(avg(name).alias(f"avg_{name}") for name in avg_cols),
        )
    )


def segment_rate_risk(raw: DataFrame, min_transactions: int = 30) -> DataFrame:
    """Assign risk bands by absolute fraud rate to segments with at least `min_transactions` raw, unfiltered rows."""
    segments = (
        raw.select(
            whole_digits("addr1").alias("billing_zip"),
            col("card4").alias("card_network"),
            "isfraud",
        )
        .filter(isnotnull("billing_zip"))
        .groupBy(*SEGMENT_KEYS)
        .agg(
            count("*").alias("total_transactions"),
            F.sum("isfraud").alias("total_frauds"),
        )
        .filter(col("total_transactions") >= min_transactions)
    )
    return segments.withColumns(
        {
            "fraud_rate_pct": rounded_percent("total_frauds", "total_transactions", 4),
            "risk_band": bands.rate_band(
                col("total_frauds") / col("total_transactions")
            ),
        }
    )
