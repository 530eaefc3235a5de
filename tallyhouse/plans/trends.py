"""Trends by card network and RFM segmentation by billing zip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import rfm, trends
from tallyhouse.plans.risk import stg_transactions


def rolling_fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each card network's rolling fraud rate over its last 30 days with transactions."""
    return trends.rolling_fraud_rate(stg_transactions(spark, data_dir))


def mom_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each card network's monthly volume to its previous month with transactions."""
    return trends.mom_volume(stg_transactions(spark, data_dir))


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign recency, frequency and monetary quintiles and a segment to each billing zip, flagging the top 200."""
    return rfm.rfm_segments(stg_transactions(spark, data_dir))


def rfm_segments_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM metrics and approximate quintiles for each billing zip. Tied values get the same score."""
    return rfm.rfm_segments_approx(stg_transactions(spark, data_dir))
