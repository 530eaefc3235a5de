"""Bank filing jobs: load landed JSON pages into the regulatory table, and upsert new and amended filings."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit

from tallyhouse.functions.calendar import filing_date
from tallyhouse.jobs.loading import load_regulatory
from tallyhouse.operators.regulatory import metrics_by_status
from tallyhouse.operators.upsert import VERSION_COLUMNS, has_merge_key, merge_filings
from tallyhouse.session import materialize_with_metrics
from tallyhouse.sources import files, schemas
from tallyhouse.sources.delimited import write_csv
from tallyhouse.sources.filing_pages import PAGE_FIELDS, parse_pages
from tallyhouse.sources.releases import ReleaseStore
from tallyhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

FILINGS = "raw.filings"
UNREADABLE_PAGES = "rejects.filing_pages"
NULL_KEY_UPDATES = "rejects.filing_updates"

# Report date of the quarter loaded by default, as yyyyMMdd.
DEFAULT_REPORT_DATE = 20260331


def flatten_filing_pages(
    pages: DataFrame, warehouse: Warehouse, report_date: int = DEFAULT_REPORT_DATE
) -> str:
    """Write the records for one report date as CSV and return the path. Unreadable pages go to a reject table."""
    # Materialize before filtering, because predicate pushdown into the flattening step would re-parse each record.
    parsed_df, metrics = materialize_with_metrics(
        parse_pages(pages), unreadable=count("problem")
    )
    warehouse.replace(
        UNREADABLE_PAGES,
        parsed_df.filter(isnotnull("problem")).select("page_id", "problem"),
    )
    if metrics["unreadable"]:
        log.warning(
            "%d pages could not be read; see %s",
            metrics["unreadable"],
            warehouse.sql_name(UNREADABLE_PAGES),
        )
    records = parsed_df.filter(col("repdte") == report_date).select(*PAGE_FIELDS)
    return write_csv(records, warehouse.path("landing"), "bank_filings")


def refresh_regulatory_table(
    pages: DataFrame, warehouse: Warehouse, report_date: int = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Load a quarter's pages into the regulatory table and return its metrics by status."""
    return metrics_by_status(
        load_regulatory(flatten_filing_pages(pages, warehouse, report_date), warehouse)
    )


@dataclass(frozen=True)
class FilingHistory:
    """Table of filings for all quarters, maintained by upserting batches of updates.

    Merges are copy-on-write: only the affected report-year partitions are rewritten, into a new release whose index
    references the other partitions at their existing paths. An interrupted merge therefore loses no data.
    """

    warehouse: Warehouse

    def exists(self) -> bool:
        """Return whether the history has a published release."""
        return self._releases.current() is not None

    def replace(self, filings: DataFrame) -> None:
        """Replace the entire history with the given filings."""
        null_version_columns = {
            name: lit(None).cast(schemas.FILING_UPDATES[name])
            for name in VERSION_COLUMNS
        }
        self._publish(filings.withColumns(null_version_columns), kept={})

    def merge(self, updates: DataFrame) -> None:
        """Upsert a batch of updates. The operation is idempotent."""
        affected_years = [
            row[0]
            for row in updates.filter(has_merge_key())
            .select(_report_year())
            .distinct()
            .collect()
        ]
        if affected_years:
            retained_partitions = self._index()
            affected_paths = [
                retained_partitions.pop(f"report_year={year}", None)
                for year in affected_years
            ]
            self._publish(
                merge_filings(self._read(filter(None, affected_paths)), updates),
                retained_partitions,
            )

    def read(self) -> DataFrame:
        """Return the current filings, each with the `update_id` that produced it, or null if it was never updated."""
        return self._read(self._index().values()).select(
            *schemas.BANK_FILINGS, "update_id"
        )

    @property
    def _releases(self) -> ReleaseStore:
        return self.warehouse.releases(FILINGS)

    def _index(self) -> dict[str, str]:
        """Return the path of each report-year partition, relative to the table root."""
        return files.read_json(
            self.warehouse.spark, f"{self._releases.require_current()}/index.json"
        )

    def _read(self, partition_paths: Iterable[str]) -> DataFrame:
        reader = self.warehouse.spark.read.schema(
            schemas.to_ddl(schemas.FILING_UPDATES)
        )
        return reader.parquet(
            *(f"{self._releases.root}/{path}" for path in partition_paths)
        )

    def _publish(self, filings: DataFrame, kept: dict[str, str]) -> None:
        spark = self.warehouse.spark
        draft_path = self._releases.draft()
        partitioned_df = filings.withColumn("report_year", _report_year()).hint(
            "rebalance", "report_year"
        )
        partitioned_df.write.partitionBy("report_year").parquet(draft_path)
        release_dir = draft_path.removeprefix(f"{self._releases.root}/")
        new_partitions = {
            name: f"{release_dir}/{name}"
            for name in files.list_dir(spark, draft_path)
            if "=" in name
        }
        files.create_json(spark, f"{draft_path}/index.json", {**kept, **new_partitions})
        self._releases.publish(draft_path)


def upsert_quarter(updates: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert a batch into the filing history and return the result. Rows with a null merge key go to a reject table."""
    history = FilingHistory(warehouse)
    warehouse.replace(NULL_KEY_UPDATES, updates.filter(~has_merge_key()))
    history.merge(updates)
    return history.read()


def _report_year() -> Column:
    """Return the partition year. Null and invalid dates map to 0, so bad data cannot inflate the partition count."""
    return coalesce(F.year(filing_date("repdte")), lit(0))
