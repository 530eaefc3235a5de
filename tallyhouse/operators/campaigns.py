"""The campaign mart and its metrics, which measure audience response to marketing calls."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, desc, lit, when

from tallyhouse.functions import bands
from tallyhouse.functions.cleaning import finite
from tallyhouse.functions.exact import (
    percent,
    rounded_mean,
    rounded_percent,
    rounded_integer_mean,
)
from tallyhouse.operators.ranking import top_ranked
from tallyhouse.operators.rollups import aggregate_by_each_dimension

AUDIENCE_KEYS = (
    "contact_channel",
    "contact_month",
    "contact_day",
    "age_segment",
    "job_category",
    "marital_status",
    "education_level",
    "prev_campaign_outcome",
)
KPI_DIMENSIONS = (
    "contact_channel",
    "contact_month",
    "age_segment",
    "job_category",
    "performance_tier",
)


def campaign_response(calls_df: DataFrame) -> DataFrame:
    """Aggregate cleaned calls into contacts, subscriptions and averages by audience, contact month and day."""
    contact_count = count("*")
    subscription_count = F.sum("subscribed")
    return (
        calls_df.withColumn("age_segment", bands.age_segment("customer_age"))
        .groupBy(*AUDIENCE_KEYS)
        .agg(
            contact_count.alias("total_contacts"),
            subscription_count.alias("total_subscribed"),
            rounded_percent(subscription_count, contact_count, 4).alias(
                "response_rate_pct"
            ),
            rounded_integer_mean("call_duration_seconds", 0).alias(
                "avg_call_duration_s"
            ),
            rounded_integer_mean("num_contacts_this_campaign", 2).alias("avg_contacts"),
            rounded_mean(finite("euribor_3m_rate"), 4).alias("avg_euribor_rate"),
            rounded_mean(finite("consumer_price_idx"), 4).alias("avg_cpi"),
        )
    )


def mart_campaign_performance(response_df: DataFrame) -> DataFrame:
    """Add performance tiers. Three keys are dropped without reaggregating, so apparent duplicates must be kept."""
    projected_df = response_df.drop("contact_day", "marital_status", "education_level")
    return projected_df.withColumn(
        "performance_tier", bands.performance_tier("response_rate_pct")
    )


def campaign_kpis(
    mart_df: DataFrame, dimensions: Sequence[str] = KPI_DIMENSIONS
) -> DataFrame:
    """Compute the weighted response rate overall and by each dimension separately; 0 if there are no contacts."""
    totals_df = aggregate_by_each_dimension(
        mart_df, dimensions, _contact_aggregates()
    ).fillna(0, ["total_contacts", "total_subscribed"])
    return totals_df.withColumn(
        "response_rate_pct",
        coalesce(percent("total_subscribed", "total_contacts"), lit(0.0)),
    )


def response_by_age(mart_df: DataFrame) -> DataFrame:
    """Rank age segments by weighted response rate. `unweighted_pct` treats audiences equally regardless of size."""
    segments_df = mart_df.groupBy("age_segment").agg(
        *_contact_aggregates(),
        percent(F.sum("total_subscribed"), F.sum("total_contacts")).alias(
            "weighted_pct"
        ),
        avg("response_rate_pct").alias("unweighted_pct"),
    )
    ranked_df = top_ranked(
        segments_df,
        [desc("weighted_pct"), "age_segment"],
        k=len(bands.AGE_UPPER_BOUNDS) + 1,
    )
    return ranked_df.select(*segments_df.columns, "rank_no")


def channel_gap(
    mart_df: DataFrame, first: str = "cellular", second: str = "telephone"
) -> DataFrame:
    """Compute the weighted and unweighted response rate gap (`first` minus `second`) in percentage points."""

    def for_channel(channel: str, name: str) -> Column:
        return when(col("contact_channel") == channel, col(name))

    def weighted_rate(channel: str) -> Column:
        return percent(
            F.sum(for_channel(channel, "total_subscribed")),
            F.sum(for_channel(channel, "total_contacts")),
        )

    return mart_df.agg(
        weighted_rate(first).alias(f"{first}_pct"),
        weighted_rate(second).alias(f"{second}_pct"),
        (weighted_rate(first) - weighted_rate(second)).alias("weighted_gap_points"),
        (
            avg(for_channel(first, "response_rate_pct"))
            - avg(for_channel(second, "response_rate_pct"))
        ).alias("unweighted_gap_points"),
    )


def channel_summary(raw_df: DataFrame) -> DataFrame:
    """Compute contacts, response rate and mean call duration per channel from raw, uncleaned calls."""
    return raw_df.groupBy(col("contact").alias("channel")).agg(
        count("*").alias("contacts"),
        rounded_percent(count_raw_subscriptions(), count("*"), 2).alias(
            "response_rate_pct"
        ),
        avg("duration").alias("avg_call_duration_s"),
    )


def response_by_age_channel(raw_df: DataFrame, min_contacts: int = 50) -> DataFrame:
    """Summarize age segment and channel pairs with at least `min_contacts` raw calls, highest response rate first."""
    return (
        raw_df.groupBy(
            bands.age_segment("age").alias("age_segment"),
            col("contact").alias("contact_channel"),
        )
        .agg(
            count("*").alias("total_contacts"),
            count_raw_subscriptions().alias("total_subscribed"),
            rounded_percent(count_raw_subscriptions(), count("*"), 2).alias(
                "response_rate_pct"
            ),
            rounded_integer_mean("duration", 0).alias("avg_call_duration_s"),
        )
        .filter(col("total_contacts") >= min_contacts)
        .orderBy(desc("response_rate_pct"), "age_segment", "contact_channel")
    )


def count_raw_subscriptions() -> Column:
    """Return an aggregate that counts raw calls whose outcome is exactly "yes"."""
    return count_if(col("y") == "yes")


def _contact_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("total_contacts", "total_subscribed")]
