"""Tests that the weekly refresh validates marts and publishes them atomically."""

import pytest

from tallyhouse.jobs import refresh
from tallyhouse.sources.releases import ReleaseStore
from tests.support import raw

VALID_WEEKLY_TRANSACTIONS = [{"isfraud": 1}] + [{}] * 19


def run(spark, warehouse, transactions, calls=({},)):
    tables = {
        "card_transactions": transactions,
        "campaigns": calls,
        "bank_filings": [{}],
    }
    return refresh.run_weekly_refresh(
        *(raw(spark, *table) for table in tables.items()), warehouse, retry_seconds=0
    )


def test_failed_check_preserves_published_marts(spark, warehouse):
    release_store = refresh.published_marts(warehouse)

    invalid_age_run = run(spark, warehouse, VALID_WEEKLY_TRANSACTIONS, [{"age": 16}])
    assert (invalid_age_run.halted_at, release_store.current()) == (
        "quality_gate",
        None,
    )
    assert invalid_age_run.failures == ["campaigns age.between: 1 of 1 rows unexpected"]

    valid_run = run(spark, warehouse, VALID_WEEKLY_TRANSACTIONS)
    assert valid_run.published

    null_date_run = run(
        spark,
        warehouse,
        [*VALID_WEEKLY_TRANSACTIONS, {"transactiondt": None, "addr1": 9.0}],
        [{"age": 16}],
    )
    assert (null_date_run.halted_at, null_date_run.built_rows["mart_customer_360"]) == (
        "model_tests",
        2,
    )
    assert "mart_fraud_dashboard txn_date.not_null: 1 rows" in null_date_run.failures
    assert {
        mart: release_store.read(mart).count() for mart in refresh.REFRESHED_MARTS
    } == valid_run.built_rows


def test_stage_succeeds_on_retry_after_two_failures(spark, warehouse, monkeypatch):
    original_publish = ReleaseStore.publish
    attempts = []

    def flaky_publish(release_store, draft):
        if release_store == refresh.published_marts(warehouse):
            attempts.append(draft)
            if len(attempts) < 3:
                raise OSError("storage is briefly away")
        original_publish(release_store, draft)

    monkeypatch.setattr(ReleaseStore, "publish", flaky_publish)
    assert run(spark, warehouse, VALID_WEEKLY_TRANSACTIONS).published
    assert attempts == [refresh.published_marts(warehouse).current()] * 3


def test_refresh_aborts_before_building_marts_when_retries_are_exhausted(
    spark, warehouse, monkeypatch
):
    attempts = []
    monkeypatch.setattr(refresh, "_store_raw", lambda *_: attempts.append(1) or 1 / 0)
    with pytest.raises(ZeroDivisionError):
        run(spark, warehouse, VALID_WEEKLY_TRANSACTIONS)
    assert len(attempts) == 3
    assert not warehouse.exists("published")
