"""Marketing call queries: the campaign mart and response rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import campaigns, staging
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.warehouse import Warehouse


def stg_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned calls with an encoded outcome and a deterministic, gapless surrogate key."""
    return staging.stg_campaigns(read_table(spark, data_dir, "campaigns"))


def campaign_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate contacts, subscriptions and call averages by eight audience and timing dimensions."""
    return campaigns.campaign_response(
        staging.clean_calls(read_table(spark, data_dir, "campaigns"))
    )


def build_campaign_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the campaign mart without writing it to the warehouse."""
    return campaigns.mart_campaign_performance(campaign_response(spark, data_dir))


def mart_campaign_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the campaign mart: response metrics and a performance tier per audience."""
    return Warehouse.scratch(spark).replace(
        "marts.mart_campaign_performance", build_campaign_mart(spark, data_dir)
    )


def campaign_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weighted response rate overall and by channel, month, age, job and tier."""
    return campaigns.campaign_kpis(build_campaign_mart(spark, data_dir))


def response_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank age segments by response rate."""
    return campaigns.response_by_age(build_campaign_mart(spark, data_dir))


def channel_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cellular response rate minus the telephone response rate, in percentage points."""
    return campaigns.channel_gap(build_campaign_mart(spark, data_dir))


def channel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute contact count, response rate and mean call duration per channel from raw calls."""
    return campaigns.channel_summary(read_table(spark, data_dir, "campaigns"))


def response_by_age_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return age segment and channel pairs with at least 50 raw calls, ordered by descending response rate."""
    return campaigns.response_by_age_channel(read_table(spark, data_dir, "campaigns"))
