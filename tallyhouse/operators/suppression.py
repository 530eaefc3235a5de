"""Suppress offers to high-risk segments and audit suppression failures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    lit,
    when,
)

from tallyhouse.functions import bands
from tallyhouse.functions.exact import percent, rounded_sum
from tallyhouse.operators.campaigns import channel_summary
from tallyhouse.operators.joins import skew_safe_join
from tallyhouse.operators.ranking import top_ranked
from tallyhouse.operators.risk import (
    SEGMENT_KEYS,
    assign_risk_bands,
    has_segment,
    segment_rate_risk,
)
from tallyhouse.operators.staging import stg_transactions
from tallyhouse.session import materialize

# Flag values for audit rows.
CONTROL_GAP_FLAG = "RISK CONTROL GAP"
MISSED_SUPPRESSION_FLAG = "SHOULD HAVE BEEN SUPPRESSED"


def filter_high_risk(segments: DataFrame) -> DataFrame:
    """Return the rows whose `risk_band` requires suppression."""
    return segments.filter(bands.eligibility("risk_band") == bands.SUPPRESS)


def suppress_targets(targets: DataFrame, customers: DataFrame) -> DataFrame:
    """Drop targets in suppressed segments and add the segment's `campaign_eligibility` to the rest.

    Join keys must match exactly. Unmatched targets are kept with a null eligibility.
    """
    targets = targets.drop("campaign_eligibility")
    joined = skew_safe_join(
        targets,
        customers.select(*SEGMENT_KEYS, "campaign_eligibility"),
        SEGMENT_KEYS,
        "left",
    )
    allowed_targets = joined.filter(
        ~col("campaign_eligibility").eqNullSafe(bands.SUPPRESS)
    )
    return allowed_targets.select(*targets.columns, "campaign_eligibility")


def control_gap_alerts(contacts: DataFrame, customers: DataFrame) -> DataFrame:
    """Return one alert per contact row that matches a suppressed segment."""
    violations = skew_safe_join(
        contacts,
        filter_high_risk(customers).select(*SEGMENT_KEYS, "risk_band"),
        SEGMENT_KEYS,
    )
    return violations.select(
        "contact_id",
        "contacted_at",
        "offer_code",
        *SEGMENT_KEYS,
        "contact_channel",
        "risk_band",
        lit(CONTROL_GAP_FLAG).alias("flag"),
    )


def control_gap_audit(contacts: DataFrame, customers: DataFrame) -> DataFrame:
    """Return suppressed segments that still received offers, per channel, ordered by descending risk score."""
    return (
        _contact_counts(contacts)
        .join(filter_high_risk(customers), list(SEGMENT_KEYS))
        .select(
            *SEGMENT_KEYS,
            "contact_channel",
            "risk_band",
            "avg_risk_z_score",
            "contacts",
            "subscribers",
        )
        .withColumn("flag", lit(CONTROL_GAP_FLAG))
        .orderBy(desc("avg_risk_z_score"), *SEGMENT_KEYS, "contact_channel")
    )


def response_by_risk_band(contacts: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute offer response rates per risk band and channel. Unmatched contacts get the Unknown band."""
    return (
        _contact_counts(contacts)
        .join(
            customers.select(*SEGMENT_KEYS, col("risk_band").alias("matched_band")),
            list(SEGMENT_KEYS),
            "left",
        )
        .groupBy(
            coalesce("matched_band", lit(bands.UNKNOWN_BAND)).alias("risk_band"),
            "contact_channel",
        )
        .agg(
            F.sum("contacts").alias("contacts"),
            F.sum("subscribers").alias("subscribers"),
            percent(F.sum("subscribers"), F.sum("contacts")).alias("response_rate_pct"),
            count("matched_band").alias("segments_contacted"),
        )
    )


def suppression_gap(
    transactions: DataFrame, calls: DataFrame, channel: str = "cellular", k: int = 50
) -> DataFrame:
    """Return the top `k` high-risk raw segments by fraud rate, with the response rate of `channel`.

    The result is empty if no raw call used that channel.
    """
    channel_rate = (
        channel_summary(calls.filter(col("contact") == channel))
        .select("response_rate_pct")
        .scalar()
    )
    top_segments = (
        filter_high_risk(segment_rate_risk(transactions))
        .orderBy(desc("fraud_rate_pct"), *SEGMENT_KEYS)
        .limit(k)
    )
    return top_segments.select(
        *SEGMENT_KEYS,
        "fraud_rate_pct",
        "risk_band",
        "total_transactions",
        "total_frauds",
        lit(channel).alias("best_campaign_channel"),
        channel_rate.alias("channel_response_rate"),
        lit(MISSED_SUPPRESSION_FLAG).alias("suppression_flag"),
    ).filter(isnotnull("channel_response_rate"))


def customer_channel_360(customers: DataFrame, calls: DataFrame) -> DataFrame:
    """Pair each segment with every channel used for young adults in the cleaned calls, or null if there are none.

    Transactions have no age data, so every segment is assumed to belong to the young adult audience.
    """
    age_segment = lit("young_adult").alias("age_segment")
    channels = (
        calls.filter(bands.age_segment("customer_age") == bands.YOUNG_ADULT)
        .select(age_segment, col("contact_channel").alias("preferred_campaign_channel"))
        .distinct()
    )
    segments = customers.select(
        *SEGMENT_KEYS,
        "avg_risk_z_score",
        col("risk_band").alias("max_risk_band"),
        "total_fraud_events",
        "total_transactions",
        "total_transaction_value",
        "campaign_eligibility",
        age_segment,
    )
    joined = skew_safe_join(materialize(segments), channels, ["age_segment"], "left")
    return joined.select(*segments.columns, "preferred_campaign_channel")


def eligibility_changes(raw: DataFrame, batches_back: int = 13) -> DataFrame:
    """Return segments whose current eligibility differs from that of `batches_back` batches ago.

    Each snapshot uses its own mean and standard deviation, so eligibility can change without new transactions. New
    segments are included unless they are currently eligible. Both snapshots are aggregated in a single pass.
    """
    is_old = col("batch_no") <= raw.agg(F.max("batch_no") - batches_back).scalar()
    totals = (
        stg_transactions(raw.withColumn("is_old", is_old), carry=["is_old"])
        .filter(has_segment())
        .groupBy(*SEGMENT_KEYS)
        .agg(
            count("*").alias("total_transactions"),
            F.sum("is_fraud").alias("fraud_count"),
            count_if("is_old").alias("old_transactions"),
            F.sum(when(col("is_old"), col("is_fraud"))).alias("old_frauds"),
        )
    )
    new_bands = assign_risk_bands(totals).withColumnRenamed(
        "risk_band", "new_risk_band"
    )
    old_and_new_bands = assign_risk_bands(
        new_bands, frauds="old_frauds", transactions="old_transactions"
    )
    has_old_transactions = col("old_transactions") > 0
    return old_and_new_bands.filter(
        bands.eligibility("risk_band") != bands.eligibility("new_risk_band")
    ).select(
        *SEGMENT_KEYS,
        when(has_old_transactions, col("risk_band")).alias("old_risk_band"),
        "new_risk_band",
        when(has_old_transactions, bands.eligibility("risk_band")).alias(
            "old_eligibility"
        ),
        bands.eligibility("new_risk_band").alias("new_eligibility"),
        (col("total_transactions") - col("old_transactions")).alias(
            "added_transactions"
        ),
    )


def eligibility_counts(customers: DataFrame) -> DataFrame:
    """Aggregate segment counts, transactions, fraud events and transaction value by eligibility status."""
    return customers.groupBy("campaign_eligibility").agg(
        count("*").alias("segment_count"),
        F.sum("total_transactions").alias("total_transactions"),
        F.sum("total_fraud_events").alias("total_fraud_events"),
        rounded_sum("total_transaction_value").alias("total_transaction_value"),
    )


def critical_segments(customers: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` Critical segments with the most fraud events."""
    critical = customers.filter(col("risk_band") == "Critical").select(
        *SEGMENT_KEYS, "total_fraud_events"
    )
    return top_ranked(critical, [desc("total_fraud_events"), *SEGMENT_KEYS], k)


def top_fraud_zips(customers: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` billing ZIP codes with the most fraud events."""
    aggregates = (
        F.sum(name).alias(name) for name in ("total_fraud_events", "total_transactions")
    )
    return top_ranked(
        customers.groupBy("billing_zip").agg(*aggregates),
        [desc("total_fraud_events"), "billing_zip"],
        k,
    )


def _contact_counts(contacts: DataFrame) -> DataFrame:
    """Count distinct contacts and subscribers per segment and channel. Pre-aggregating avoids join key skew."""
    return (
        contacts.select("contact_id", *SEGMENT_KEYS, "contact_channel", "subscribed")
        .distinct()
        .groupBy(*SEGMENT_KEYS, "contact_channel")
        .agg(
            count("*").alias("contacts"),
            count_if(col("subscribed") == 1).alias("subscribers"),
        )
    )
