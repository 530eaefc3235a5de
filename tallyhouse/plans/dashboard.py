"""The daily fraud mart and the dashboard metrics derived from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import dashboard, regulatory, risk, suppression, trends
from tallyhouse.plans.regulatory import regulatory_filings
from tallyhouse.plans.risk import stg_transactions
from tallyhouse.sources.warehouse import Warehouse


def daily_fraud_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fraud mart without writing it to the warehouse."""
    staged = stg_transactions(spark, data_dir)
    return risk.mart_fraud_dashboard(staged, risk.segment_bands(staged))


def mart_fraud_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fraud mart: daily metrics by product, network, card type and risk band."""
    return Warehouse.scratch(spark).replace(
        "marts.mart_fraud_dashboard", daily_fraud_groups(spark, data_dir)
    )


def overall_fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overall fraud rate and, for comparison, the misleading unweighted mean of the mart's rates."""
    return dashboard.overall_fraud_rate(daily_fraud_groups(spark, data_dir))


def fraud_by_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank card networks by fraud count. Risk bands are not needed, so they are not computed."""
    staged = stg_transactions(spark, data_dir)
    return dashboard.fraud_by_network(
        staged.groupBy("card_network").agg(*risk.fraud_counts())
    )


def fraud_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transaction count, fraud rate and volume per month, product and network, flagging rates above 5%."""
    return dashboard.fraud_kpis(daily_fraud_groups(spark, data_dir))


def executive_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transaction count, fraud rate and volume overall, by month and by product."""
    return dashboard.executive_overview(daily_fraud_groups(spark, data_dir))


def yoy_volume_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-over-year change in monthly volume."""
    return dashboard.yoy_volume_change(daily_fraud_groups(spark, data_dir))


def mom_fraud_rate_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each month's fraud rate and its change in percentage points, skipping the unneeded risk bands."""
    return dashboard.mom_fraud_rate_change(
        trends.daily_fraud(stg_transactions(spark, data_dir))
    )


def risk_band_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of transactions across risk bands, with each band's display colour."""
    return dashboard.risk_band_mix(daily_fraud_groups(spark, data_dir))


def fraud_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot fraud rates to one row per card network and one column per risk band."""
    return dashboard.fraud_matrix(daily_fraud_groups(spark, data_dir))


def cross_filter_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the fraud mart to the risk bands of the suppressed segments."""
    staged = stg_transactions(spark, data_dir)
    segments = risk.segment_bands(staged)
    return dashboard.cross_filter_by_band(
        risk.mart_fraud_dashboard(staged, segments),
        suppression.filter_high_risk(segments),
    )


def fraud_with_regulatory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the fraud mart to the regulatory summary on date."""
    summary = regulatory.mart_regulatory_summary(regulatory_filings(spark, data_dir))
    return dashboard.fraud_with_regulatory(daily_fraud_groups(spark, data_dir), summary)
