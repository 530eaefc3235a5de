"""Load landing files into the raw tables. Each loader fully overwrites its table, so reruns are idempotent."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, count, format_string, lit, when

from tallyhouse.operators import identity, profiling, quality
from tallyhouse.operators.dedupe import RepeatedIds, head_sample
from tallyhouse.operators.joins import skew_safe_join
from tallyhouse.operators.regulatory import LOAN_FIELDS, STATE, regulatory_table
from tallyhouse.session import materialize, run_concurrently
from tallyhouse.sources import files, schemas
from tallyhouse.sources.call_files import parse_call_lines, read_call_lines
from tallyhouse.sources.delimited import read_csv, write_csv
from tallyhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

TRANSACTIONS = "raw.card_transactions"
CAMPAIGNS = "raw.campaigns"
REGULATORY = "raw.regulatory"
REJECTED_CALL_FILES = "rejects.call_files"

# Maximum number of rejected files to log. The reject table has the full list.
_MAX_LOGGED_REJECTS = 100

# Sort keys used to sample each dataset. Ties are broken by the remaining columns.
SAMPLE_ORDER = {
    "card_transactions": ("batch_no", "transactionid"),
    "txn_identity": ("transactionid",),
    "campaigns": (),
    "bank_filings": ("repdte", "cert"),
}


@dataclass(frozen=True)
class LandedFiles:
    """Input paths, each a file or a directory. `multiline` is passed to `read_csv`."""

    calls: str
    filings: str
    transactions: str
    identity: str
    multiline: bool = False

    @classmethod
    def under(cls, landing_dir: str) -> LandedFiles:
        """Build the input paths from the default file names in `landing_dir`."""
        names = ("campaigns", "bank_filings", "card_transactions", "txn_identity")
        return cls(*(f"{landing_dir}/{name}.csv" for name in names))


@dataclass(frozen=True)
class LoaderOutcome:
    """Result of a loader run, including the target table's row count afterwards."""

    loader: str
    stored_rows: int
    seconds: float
    error: str | None

    @property
    def status(self) -> str:
        return "PASSED" if self.error is None else "FAILED"


def load_transactions(
    transaction_path: str,
    identity_path: str,
    warehouse: Warehouse,
    infer_types: bool = True,
    multiline: bool = False,
) -> DataFrame:
    """Join transaction and identity CSV files into the raw transaction table. Nothing is filtered or deduplicated.

    Undeclared column types are inferred from all values, or left as strings if `infer_types` is False.
    """
    read = partial(
        read_csv, warehouse.spark, infer_others=infer_types, multiline=multiline
    )
    transactions = read(
        transaction_path, schemas.CARD_TRANSACTIONS, required=[identity.KEY, "isfraud"]
    )
    identities = read(identity_path, schemas.TXN_IDENTITY, required=[identity.KEY])
    raw_df = warehouse.replace_checked(
        TRANSACTIONS, identity.enrich_identity(transactions, identities, read_once=True)
    )
    log.info(
        "Fraud rate of the stored transactions: %s%%",
        profiling.raw_fraud_rate(raw_df).first()[0],
    )
    return raw_df


def load_deduplicated_transactions(
    transactions: DataFrame, identities: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Write one row per transaction id, enriched with identity data and with missing values filled by sentinels."""
    duplicates = RepeatedIds.of(transactions)
    input_count, non_null_count = transactions.agg(
        count("*"), count(identity.KEY)
    ).first()
    distinct_count = non_null_count - duplicates.surplus_rows
    deduplicated_df = identity.enrich_identity_deduplicated(
        transactions, identities, duplicates
    )
    raw_df = warehouse.replace_checked(
        TRANSACTIONS, deduplicated_df, expected_rows=distinct_count
    )
    log.info(
        "Dropped %d of %d rows for a missing or repeated id",
        input_count - distinct_count,
        input_count,
    )
    return raw_df


def reconcile_counts(
    transactions: DataFrame, identities: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Write the joined transactions and reconcile row counts. Duplicate identity rows cause a mismatch."""
    stored_rows = warehouse.replace(
        TRANSACTIONS, identity.enrich_identity(transactions, identities)
    ).count()
    return identity.identity_join_stats(transactions, identities).select(
        "source_rows",
        lit(stored_rows).cast("bigint").alias("stored_rows"),
        "matched_rows",
        "multiplied_ids",
        "orphan_identity_rows",
        (col("source_rows") == stored_rows).alias("counts_match"),
    )


def load_campaigns(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Load calls from valid files. A file with any invalid outcome or age is skipped and listed in the reject table."""
    calls = materialize(parse_call_lines(lines))

    def format_error(count_col: str, issue: str) -> Column:
        return when(
            col(count_col) > 0,
            format_string(f"%d of %d records with {issue}", count_col, "row_count"),
        )

    reason = concat_ws(
        "; ",
        format_error("bad_outcome_rows", "an outcome other than yes or no"),
        format_error(
            "bad_age_rows", "no age from {} to {}".format(*quality.VALID_AGE_RANGE)
        ),
    )
    failed_df = quality.preload_checks(calls, by=["file_id"]).filter(~col("passed"))
    rejected_df = warehouse.replace(
        REJECTED_CALL_FILES, failed_df.select("file_id", reason.alias("reason"))
    )
    for file_id, message in rejected_df.orderBy("file_id").take(_MAX_LOGGED_REJECTS):
        log.warning("Rejected call file %s: %s", file_id, message)

    raw_df = warehouse.replace_checked(
        CAMPAIGNS, skew_safe_join(calls, rejected_df, ["file_id"], "left_anti")
    )
    log.info(
        "Subscription rate of the stored calls: %s%%",
        profiling.subscription_rate(raw_df).first()[0],
    )
    return raw_df


def load_regulatory(
    filings_path: str, warehouse: Warehouse, multiline: bool = False
) -> DataFrame:
    """Load and return CSV filings with their loan quality metrics. Only the two loan columns are required.

    The stored table also keeps each filing's state for regional reporting.
    """
    filings = read_csv(
        warehouse.spark,
        filings_path,
        schemas.BANK_FILINGS,
        required=LOAN_FIELDS,
        multiline=multiline,
    )
    raw_df = warehouse.replace_checked(
        REGULATORY, regulatory_table(filings, with_state=True)
    ).drop(STATE)
    log.info(
        "Stored filings by status: %s",
        dict(sorted(profiling.value_counts(raw_df, "rag_status").collect())),
    )
    return raw_df


def load_extracts(
    extracts: Mapping[str, str], warehouse: Warehouse, multiline: bool = False
) -> DataFrame:
    """Load each named CSV extract into a raw table with an inferred schema, and return the column profiles."""
    spark = warehouse.spark
    for path in extracts.values():
        files.require_path_exists(spark, path)
    read = partial(read_csv, spark, types={}, infer_others=True, multiline=multiline)
    typed_dfs = run_concurrently(
        spark, {name: partial(read, path) for name, path in extracts.items()}
    )
    writes = {
        name: partial(warehouse.replace_checked, f"raw.{name}", df)
        for name, df in typed_dfs.items()
    }
    tables = run_concurrently(spark, writes)
    profiles = (
        profiling.column_ranges(tables[name]).select(lit(name).alias("table_name"), "*")
        for name in tables
    )
    return reduce(DataFrame.union, profiles)


def load_all_sources(
    inputs: LandedFiles, warehouse: Warehouse, infer_types: bool = True
) -> list[LoaderOutcome]:
    """Run the three loaders sequentially and return their outcomes. A failed loader does not stop the others."""
    spark = warehouse.spark
    loaders: list[tuple[str, str, Callable[[], DataFrame]]] = [
        (
            "load_campaigns",
            CAMPAIGNS,
            lambda: load_campaigns(read_call_lines(spark, inputs.calls), warehouse),
        ),
        (
            "load_regulatory",
            REGULATORY,
            lambda: load_regulatory(inputs.filings, warehouse, inputs.multiline),
        ),
        (
            "load_transactions",
            TRANSACTIONS,
            lambda: load_transactions(
                inputs.transactions,
                inputs.identity,
                warehouse,
                infer_types,
                inputs.multiline,
            ),
        ),
    ]
    return [
        run_loader(name, table, load_fn, warehouse) for name, table, load_fn in loaders
    ]


def run_loader(
    name: str, table: str, load_fn: Callable[[], DataFrame], warehouse: Warehouse
) -> LoaderOutcome:
    """Run the loader for `table`, then log and return its outcome. Loader errors are captured, not raised."""
    start_time, error = time.monotonic(), None
    try:
        load_fn()
    except Exception as exc:
        error = f"{type(exc).__name__}: {exc}"
    stored_rows = warehouse.read(table).count() if warehouse.exists(table) else 0
    outcome = LoaderOutcome(name, stored_rows, time.monotonic() - start_time, error)
    level = logging.ERROR if error else logging.INFO
    log.log(
        level,
        "%s %s in %.1f s%s",
        name,
        outcome.status,
        outcome.seconds,
        f": {error}" if error else "",
    )
    return outcome


def write_samples(
    datasets: Mapping[str, DataFrame], warehouse: Warehouse, rows: int = 1000
) -> dict[str, str]:
    """Write the first rows of each given raw dataset as a CSV sample for development, and return the paths."""
    for name in SAMPLE_ORDER.keys() - datasets.keys():
        log.warning("No sample of %s: the dataset is missing", name)

    def write(name: str) -> str:
        return write_csv(
            head_sample(datasets[name], SAMPLE_ORDER.get(name, ()), rows),
            warehouse.path("samples"),
            name,
        )

    return run_concurrently(
        warehouse.spark, {name: partial(write, name) for name in datasets}
    )
