"""Data quality gate and refresh jobs that publish marts only after they pass validation."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from tallyhouse.errors import QualityError
from tallyhouse.jobs import loading
from tallyhouse.jobs.marts import MARTS, build_marts, build_models
from tallyhouse.operators import quality, regulatory
from tallyhouse.session import materialize, run_concurrently
from tallyhouse.sources.releases import ReleaseStore
from tallyhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

T = TypeVar("T")

REFRESHED_MARTS = (*MARTS, "mart_regulatory_summary")


@dataclass(frozen=True)
class GateResult:
    """Result of both quality suites: a summary per suite and a message for each failed rule."""

    summary: DataFrame
    failures: list[str]

    def enforce(self) -> None:
        """Raise `QualityError` if any rule failed."""
        if self.failures:
            raise QualityError("Failed quality rules: " + "; ".join(self.failures))


@dataclass(frozen=True)
class RefreshOutcome:
    """Result of a refresh: the row count of each mart built, and the stage and checks that halted it, if any."""

    built_rows: dict[str, int]
    halted_at: str | None
    failures: list[str]

    @property
    def published(self) -> bool:
        return self.halted_at is None

    def enforce(self) -> None:
        """Raise `QualityError` if the refresh was halted."""
        if not self.published:
            raise QualityError(
                f"Halted at {self.halted_at}: {'; '.join(self.failures)}"
            )


def quality_gate(transactions: DataFrame, calls: DataFrame) -> GateResult:
    """Run both quality suites on the full raw tables and log each failed rule with its counts."""
    results_df = materialize(quality.run_all_suites(transactions, calls))
    failures = [
        f"{row.suite} {row.column_name}.{row.rule}: {row.unexpected_count} of {row.element_count} rows unexpected"
        + ("" if row.observed_value is None else f", observed {row.observed_value:.4g}")
        for row in results_df.filter(~col("success")).collect()
    ]
    for failure in failures:
        log.warning("Quality rule failed: %s", failure)
    return GateResult(quality.quality_summary(results_df), failures)


def published_marts(warehouse: Warehouse) -> ReleaseStore:
    """Return the release store of validated marts. Read one with `published_marts(warehouse).read(name)`."""
    return warehouse.releases("published")


def validate_and_publish_marts(
    transactions: DataFrame, calls: DataFrame, warehouse: Warehouse
) -> tuple[RefreshOutcome, list[Row]]:
    """Build the marts in a draft release and publish them together only if all plausibility checks pass.

    Returns the outcome and the rows of `quality.publication_checks`. If filings have been loaded, the release also
    includes the regulatory mart.
    """
    releases = published_marts(warehouse)
    marts = build_marts(transactions, calls)
    if warehouse.exists(loading.REGULATORY):
        marts["mart_regulatory_summary"] = regulatory.mart_regulatory_summary(
            warehouse.read(loading.REGULATORY)
        )
    draft_dir, stored_marts, row_counts = _write_draft(marts, list(marts), releases)
    check_results = quality.publication_checks(stored_marts).collect()
    failures = _failed_plausibility_checks(check_results)
    if failures:
        log.error("The marts are not believable; they lie unpublished in %s", draft_dir)
    else:
        releases.publish(draft_dir)
    return (
        RefreshOutcome(row_counts, "plausibility" if failures else None, failures),
        check_results,
    )


def run_weekly_refresh(
    transactions: DataFrame,
    calls: DataFrame,
    filings: DataFrame,
    warehouse: Warehouse,
    retries: int = 2,
    retry_seconds: float = 5.0,
    check_plausibility: bool = False,
) -> RefreshOutcome:
    """Write the raw tables, build the four marts in a draft release, validate them, and publish them atomically.

    A failed check halts the run, and readers still see the last good release. A stage that raises is retried up to
    `retries` times. Every stage is safe to repeat, so an interrupted run can simply be restarted.
    With `check_plausibility`, the marts must also pass the plausibility checks.
    """
    run_stage = partial(_run_with_retries, retries=retries, wait_seconds=retry_seconds)
    releases = published_marts(warehouse)

    raw = run_stage(
        "store_raw", lambda: _store_raw(transactions, calls, filings, warehouse)
    )
    draft_dir, models, row_counts = run_stage(
        "build_marts", lambda: _build_draft(raw, releases)
    )
    checks = {
        "model_tests": lambda: _failed_model_tests({**raw, **models}),
        "quality_gate": lambda: quality_gate(
            raw["card_transactions"], raw["campaigns"]
        ).failures,
    }
    if check_plausibility:
        checks["plausibility"] = lambda: _failed_plausibility_checks(
            quality.publication_checks(models).collect()
        )
    for name, check in checks.items():
        failures = run_stage(name, check)
        if failures:
            log.error(
                "Refresh halted at %s; the unpublished marts are in %s", name, draft_dir
            )
            return RefreshOutcome(row_counts, name, failures)
    run_stage("publish", lambda: releases.publish(draft_dir))
    log.info("Published %s", draft_dir)
    return RefreshOutcome(row_counts, None, [])


def _store_raw(
    transactions: DataFrame, calls: DataFrame, filings: DataFrame, warehouse: Warehouse
) -> dict[str, DataFrame]:
    typed_filings = regulatory.regulatory_table(filings, with_state=True)
    writes = {
        "card_transactions": partial(
            warehouse.replace_checked, loading.TRANSACTIONS, transactions
        ),
        "campaigns": partial(warehouse.replace_checked, loading.CAMPAIGNS, calls),
        "regulatory": partial(
            warehouse.replace_checked, loading.REGULATORY, typed_filings
        ),
    }
    return run_concurrently(warehouse.spark, writes)


def _build_draft(
    raw: Mapping[str, DataFrame], releases: ReleaseStore
) -> tuple[str, dict[str, DataFrame], dict[str, int]]:
    models = build_models(raw["card_transactions"], raw["campaigns"])
    models["mart_regulatory_summary"] = regulatory.mart_regulatory_summary(
        raw["regulatory"]
    )
    return _write_draft(models, REFRESHED_MARTS, releases)


def _write_draft(
    built_models: Mapping[str, DataFrame],
    mart_names: Sequence[str],
    releases: ReleaseStore,
) -> tuple[str, dict[str, DataFrame], dict[str, int]]:
    """Write the marts to a draft release. Return its path, all models (marts read back), and mart row counts."""
    spark = releases.spark
    draft_dir = releases.draft()
    models = dict(built_models)

    def write_mart(name: str) -> int:
        models[name].write.parquet(f"{draft_dir}/{name}")
        models[name] = spark.read.schema(models[name].schema).parquet(
            f"{draft_dir}/{name}"
        )
        return models[name].count()

    return (
        draft_dir,
        models,
        run_concurrently(
            spark, {name: partial(write_mart, name) for name in mart_names}
        ),
    )


def _failed_model_tests(models: Mapping[str, DataFrame]) -> list[str]:
    failed_tests = quality.model_tests(models).filter(~col("success")).collect()
    failures = [
        f"{row.model} {row.column_name}.{row.test_name}: {row.failures} rows"
        for row in failed_tests
    ]
    for failure in failures:
        log.warning("Model test failed: %s", failure)
    return failures


def _failed_plausibility_checks(results: Sequence[Row]) -> list[str]:
    failures = [
        f"{row.mart} {row.check_name}: observed {row.observed_value}"
        for row in results
        if not row.success
    ]
    for failure in failures:
        log.warning("Plausibility check failed: %s", failure)
    return failures


def _run_with_retries(
    name: str, action: Callable[[], T], retries: int, wait_seconds: float
) -> T:
    for attempt in range(1, retries + 1):
        try:
            return action()
        except Exception as exc:
            log.warning(
                "Stage %s crashed on attempt %d and will be tried again: %s",
                name,
                attempt,
                exc,
            )
            time.sleep(wait_seconds)
    return action()
