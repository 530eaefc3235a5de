"""Data quality checks for raw tables and downstream models. Failures are returned as rows, not raised."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs import marts, refresh
from tallyhouse.operators import profiling, quality
from tallyhouse.plans.campaigns import build_campaign_mart
from tallyhouse.plans.dashboard import daily_fraud_groups
from tallyhouse.sources.tables import read_table, read_table_with_inferred_schema
from tallyhouse.sources.warehouse import Warehouse

_RAW_TABLES = ("card_transactions", "campaigns")


def transactions_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the full raw transactions table against its nine data quality rules."""
    return quality.run_transactions_suite(
        read_table_with_inferred_schema(spark, data_dir, "card_transactions")
    )


def campaigns_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the full raw campaigns table against its eight data quality rules."""
    return quality.run_campaigns_suite(
        read_table_with_inferred_schema(spark, data_dir, "campaigns")
    )


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize both validation suites and report whether the data passes the quality gate."""
    return refresh.quality_gate(
        *(
            read_table_with_inferred_schema(spark, data_dir, name)
            for name in _RAW_TABLES
        )
    ).summary


def model_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 28 column tests on the raw tables, staging models and marts."""
    raw_dfs = {name: read_table(spark, data_dir, name) for name in _RAW_TABLES}
    return quality.model_tests({**raw_dfs, **marts.build_models(*raw_dfs.values())})


def mart_plausibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the fraud mart's overall rate is plausible and all fraud and response rates are valid percentages."""
    return quality.mart_plausibility(
        daily_fraud_groups(spark, data_dir), build_campaign_mart(spark, data_dir)
    )


def publish_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the four views and three marts, and return row counts for reconciliation against staging."""
    return marts.publish_marts(
        *(read_table(spark, data_dir, name) for name in _RAW_TABLES),
        Warehouse.scratch(spark),
    )


def preload_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every raw campaign call has a yes/no outcome and an age between 0 and 120."""
    return quality.preload_checks(read_table(spark, data_dir, "campaigns"))


def unexpected_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return categorical values that are not in their column's allowed set."""
    return quality.unexpected_categories(
        *(read_table(spark, data_dir, name) for name in _RAW_TABLES)
    )


def verify_raw_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run post-load sanity checks: row counts, fraud rate, top products and outcome counts."""
    return profiling.verify_raw_load(
        *(read_table(spark, data_dir, name) for name in _RAW_TABLES)
    )


def unique_share_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact null count and approximate distinct ratio of each raw transaction column."""
    return profiling.unique_share_approx(
        read_table_with_inferred_schema(spark, data_dir, "card_transactions")
    )
