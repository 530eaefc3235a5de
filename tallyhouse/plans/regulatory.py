"""Loan quality, capital and loss reports built from bank regulatory filings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import regulatory
from tallyhouse.sources.tables import (
    has_table,
    read_table,
    read_table_with_inferred_schema,
)
from tallyhouse.sources.warehouse import Warehouse


def regulatory_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the regulatory table if it exists in `data_dir`; otherwise build it from raw filings."""
    return _read_filings_with_state(spark, data_dir).drop(regulatory.STATE)


def stg_regulatory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast filing columns to their staging types and add return on assets and capital adequacy."""
    return regulatory.stage_regulatory(regulatory_filings(spark, data_dir))


def mart_regulatory_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the regulatory mart: capital, loan quality and status counts per report date."""
    summary_df = regulatory.mart_regulatory_summary(regulatory_filings(spark, data_dir))
    return Warehouse.scratch(spark).replace("marts.mart_regulatory_summary", summary_df)


def regulatory_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five regulatory metrics for each combination of dimension and named filter."""
    return regulatory.regulatory_metrics(regulatory_filings(spark, data_dir))


def high_risk_institutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watch list of filings with a Red loan quality status."""
    return regulatory.apply_regulatory_filter(
        regulatory_filings(spark, data_dir), "high_risk_institutions"
    )


def red_bank_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Red filings with a certificate number, and average the non-performing loan ratio over all Red filings."""
    return regulatory.red_bank_summary(regulatory_filings(spark, data_dir))


def npl_by_rag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean non-performing loan ratio and filing count per RAG (Red/Amber/Green) status."""
    return regulatory.npl_by_rag(regulatory_filings(spark, data_dir))


def top_institutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten banks by total assets for each report date."""
    return regulatory.top_institutions(regulatory_filings(spark, data_dir))


def largest_institutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten filings by total assets across all report dates."""
    return regulatory.top_institutions(regulatory_filings(spark, data_dir), per=())


def loss_making_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and percentage of filings with negative net income."""
    return regulatory.loss_making_share(regulatory_filings(spark, data_dir))


def low_capital_institutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return filings with a Tier 1 capital ratio below 10%."""
    return regulatory.low_capital_institutions(regulatory_filings(spark, data_dir))


def loss_makers_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state with the most loss-making banks for each report date."""
    return regulatory.loss_makers_by_region(_read_filings_with_state(spark, data_dir))


def state_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all states by number of loss-making banks for each report date."""
    return regulatory.state_losses(_read_filings_with_state(spark, data_dir))


def rag_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarter-over-quarter RAG status transitions, including banks that start or stop filing."""
    return regulatory.rag_migration(regulatory_filings(spark, data_dir))


def _read_filings_with_state(spark: SparkSession, data_dir: str) -> DataFrame:
    if has_table(spark, data_dir, "regulatory"):
        return read_table_with_inferred_schema(spark, data_dir, "regulatory")
    return regulatory.regulatory_table(
        read_table(spark, data_dir, "bank_filings"), with_state=True
    )
