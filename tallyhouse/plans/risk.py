"""Fraud risk and campaign eligibility of customer segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs import marts, questions
from tallyhouse.operators import backtest, identity, risk, staging, suppression
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.warehouse import Warehouse

SEGMENTS_ABOVE_THEIR_NETWORK = """
WITH networks AS (
    SELECT card_network, sum(fraud_count) AS frauds, sum(total_transactions) AS transactions
    FROM mart_fraud_dashboard GROUP BY card_network)
SELECT billing_zip, card_network, campaign_eligibility, total_transactions,
    100D * total_fraud_events / total_transactions AS fraud_rate_pct,
    100D * frauds / transactions AS network_fraud_rate_pct
FROM mart_customer_360 JOIN networks USING (card_network)
WHERE CAST(total_fraud_events AS DECIMAL(19)) * transactions > CAST(frauds AS DECIMAL(19)) * total_transactions
"""


def stg_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage raw transactions: drop invalid rows, rename columns and fill missing values."""
    return staging.stg_transactions(read_table(spark, data_dir, "card_transactions"))


def customer_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate, cross-segment z-score and risk band for each (zip, card network) segment."""
    return risk.customer_risk_profile(stg_transactions(spark, data_dir))


def segment_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts, risk band and campaign eligibility per segment, without aggregating amounts."""
    return risk.segment_eligibility(
        risk.segment_bands(stg_transactions(spark, data_dir))
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer mart without writing it to the warehouse."""
    return risk.mart_customer_360(
        risk.assign_risk_bands(risk.segment_totals(stg_transactions(spark, data_dir)))
    )


def mart_customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer mart, which flags high-risk segments for campaign suppression."""
    return Warehouse.scratch(spark).replace(
        "marts.mart_customer_360", customer_segments(spark, data_dir)
    )


def zip_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each zip's campaign eligibility from its highest-risk segment, for lists without a card network."""
    return risk.roll_up_eligibility(customer_risk_profile(spark, data_dir))


def transactions_with_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each staged transaction with its segment's risk band."""
    staged_df = stg_transactions(spark, data_dir)
    return risk.transactions_with_risk(staged_df, risk.segment_bands(staged_df))


def segment_rate_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign risk bands by absolute fraud rate to segments with at least 30 raw transactions."""
    return risk.segment_rate_risk(read_table(spark, data_dir, "card_transactions"))


def eligibility_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return segments that entered or left suppression or review over the last 13 weekly batches."""
    return suppression.eligibility_changes(
        read_table(spark, data_dir, "card_transactions")
    )


def eligibility_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate segment counts and transaction totals by eligibility (suppressed, under review or eligible)."""
    return suppression.eligibility_counts(customer_segments(spark, data_dir))


def critical_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten Critical segments with the most fraud events."""
    return suppression.critical_segments(segment_eligibility(spark, data_dir))


def top_fraud_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten billing zips with the most fraud events."""
    return suppression.top_fraud_zips(segment_eligibility(spark, data_dir))


def suppress_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove high-risk segments from the campaign target lists."""
    targets_df = read_table(spark, data_dir, "offer_targets")
    return suppression.suppress_targets(
        targets_df, segment_eligibility(spark, data_dir)
    )


def control_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return high-risk segments that were sent offers, with contact and subscriber counts per channel."""
    contacts_df = read_table(spark, data_dir, "offer_contacts")
    return suppression.control_gap_audit(
        contacts_df, segment_eligibility(spark, data_dir)
    )


def response_by_risk_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute contacts, subscribers and response rate per risk band and channel."""
    contacts_df = read_table(spark, data_dir, "offer_contacts")
    return suppression.response_by_risk_band(
        contacts_df, segment_eligibility(spark, data_dir)
    )


def suppression_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 highest-risk segments that should have been suppressed, with the cellular response rate."""
    transactions_df = read_table(spark, data_dir, "card_transactions")
    return suppression.suppression_gap(
        transactions_df, read_table(spark, data_dir, "campaigns")
    )


def customer_channel_360(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair every segment with each channel used to contact young adults."""
    calls_df = staging.clean_calls(read_table(spark, data_dir, "campaigns"))
    return suppression.customer_channel_360(
        customer_segments(spark, data_dir), calls_df
    )


def suppression_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each batch's transactions and fraud events by segment eligibility derived from earlier batches."""
    return backtest.suppression_backtest(
        read_table(spark, data_dir, "card_transactions")
    )


def fraud_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate by device type and browser, and separately for transactions with no identity record."""
    return identity.fraud_by_device(
        stg_transactions(spark, data_dir), read_table(spark, data_dir, "txn_identity")
    )


def answer_mart_question(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts and query them for segments with a higher fraud rate than their card network."""
    warehouse = Warehouse.scratch(spark)
    raw_dfs = (
        read_table(spark, data_dir, name) for name in ("card_transactions", "campaigns")
    )
    marts.store_marts(marts.build_marts(*raw_dfs), warehouse)
    return questions.run_mart_query(
        SEGMENTS_ABOVE_THEIR_NETWORK, "segments_above_their_network", warehouse
    )
