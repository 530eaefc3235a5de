"""Loads and upserts from raw tables. Each reads back and returns the data it wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs import filings, loading
from tallyhouse.operators import dedupe
from tallyhouse.session import report_frame
from tallyhouse.sources import schemas
from tallyhouse.sources.delimited import read_csv
from tallyhouse.sources.filing_pages import PAGE_FIELDS
from tallyhouse.sources.tables import read_available_tables, read_table
from tallyhouse.sources.warehouse import Warehouse

# Core columns that let a reader identify a transaction in query output.
PAYMENT_COLUMNS = (
    "transactionid",
    "isfraud",
    "transactiondt",
    "transactionamt",
    "productcd",
    "card4",
)


def dedupe_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by transaction id, returning the earliest row and the original row count for each id."""
    deduplicated = dedupe.dedupe_transactions(
        read_table(spark, data_dir, "card_transactions")
    )
    return deduplicated.select(*PAYMENT_COLUMNS, "card6", "addr1", "batch_no", "copies")


def load_transactions_guarded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deduplicated transactions joined to their identity data, filling missing values with sentinels."""
    loaded = loading.load_deduplicated_transactions(
        *_read_transactions_and_identity(spark, data_dir), Warehouse.scratch(spark)
    )
    return loaded.select(
        *PAYMENT_COLUMNS,
        "addr1",
        "r_emaildomain",
        "d15",
        "v258",
        "id_02",
        "devicetype",
        "deviceinfo",
    )


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile loaded and source transaction row counts to detect fan-out from the identity join."""
    return loading.reconcile_counts(
        *_read_transactions_and_identity(spark, data_dir), Warehouse.scratch(spark)
    )


def load_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the landed call files and load the calls from those that pass."""
    return loading.load_campaigns(
        read_table(spark, data_dir, "campaign_lines"), Warehouse.scratch(spark)
    )


def flatten_filing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the landed JSON pages into one CSV dataset for the default report date."""
    path = filings.flatten_filing_pages(
        read_table(spark, data_dir, "filing_pages"), Warehouse.scratch(spark)
    )
    return read_csv(spark, path, PAGE_FIELDS)


def regulatory_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the regulatory table from the landed JSON pages and return its metrics per RAG status."""
    return filings.refresh_regulatory_table(
        read_table(spark, data_dir, "filing_pages"), Warehouse.scratch(spark)
    )


def upsert_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the current filings, then upsert the new and amended ones."""
    warehouse = Warehouse.scratch(spark)
    filings.FilingHistory(warehouse).replace(
        read_table(spark, data_dir, "bank_filings")
    )
    return filings.upsert_quarter(
        read_table(spark, data_dir, "filing_updates"), warehouse
    )


def head_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the first 1,000 rows of each raw dataset as CSV and return the transaction sample."""
    paths = loading.write_samples(
        read_available_tables(spark, data_dir, loading.SAMPLE_ORDER),
        Warehouse.scratch(spark),
    )
    if "card_transactions" in paths:
        sample = read_csv(spark, paths["card_transactions"], schemas.CARD_TRANSACTIONS)
    else:
        sample = report_frame(spark, [], schemas.to_ddl(schemas.CARD_TRANSACTIONS))
    return sample.select("batch_no", *PAYMENT_COLUMNS, "addr1")


def _read_transactions_and_identity(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "card_transactions"), read_table(
        spark, data_dir, "txn_identity"
    )
