"""Test upserts of new and amended filings."""

from datetime import datetime
from pathlib import Path

import pytest

from tallyhouse.jobs.filings import (
    FILINGS,
    NULL_KEY_UPDATES,
    FilingHistory,
    upsert_quarter,
)
from tallyhouse.sources.releases import ReleaseStore
from tests.support import raw, rows

EXISTING_FILINGS = [
    {"cert": 1},
    {"cert": 1, "asset": 2},
    {"cert": 2, "repdte": 20190331},
    {"cert": None},
    {"cert": None},
]


def update(update_id, day, **overrides):
    return {
        "update_id": update_id,
        "received_at": datetime(2026, 7, day),
        "cert": 1,
        "repdte": 20260331,
        **overrides,
    }


@pytest.fixture
def history(spark, warehouse):
    filing_history = FilingHistory(warehouse)
    filing_history.replace(raw(spark, "bank_filings", EXISTING_FILINGS))
    return filing_history


def test_upsert_replaces_matching_rows_with_latest_version_idempotently(
    spark, warehouse, history
):
    batch = [
        update(9, 1, asset=5),
        update(3, 2, asset=6),
        update(4, 2),
        update(4, 2),
        update(5, 1, cert=None),
    ]
    updates = raw(
        spark, "filing_updates", [*batch, update(6, 1, repdte=20260231, asset=7)]
    )
    expected = [
        (None, 1000, None),
        (None, 1000, None),
        (1, None, 4),
        (1, 7, 6),
        (2, 1000, None),
    ]
    for _ in range(2):
        assert (
            rows(upsert_quarter(updates, warehouse), "cert", "asset", "update_id")
            == expected
        )
    assert rows(warehouse.read(NULL_KEY_UPDATES), "update_id") == [(5,)]

    history.merge(raw(spark, "filing_updates", [update(99, 1)]))
    assert rows(history.read(), "cert", "asset", "update_id") == expected


def test_merge_rewrites_only_affected_year_partitions(spark, warehouse, history):
    history.merge(raw(spark, "filing_updates", [update(1, 1, repdte=20270331)]))
    history.merge(raw(spark, "filing_updates", [update(2, 1)]))
    table_path = Path(warehouse.path(FILINGS).removeprefix("file:"))
    partition_years = sorted(
        path.name[-4:] for path in table_path.glob("*/report_year=*")
    )
    assert partition_years == ["2019", "2026", "2026", "2027"]
    assert history.read().count() == 5


def test_failed_merge_preserves_data_and_can_be_retried(spark, history, monkeypatch):
    original_rows = rows(history.read())
    updates = raw(spark, "filing_updates", [update(1, 1)])
    with monkeypatch.context() as patch:
        patch.setattr(ReleaseStore, "publish", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            history.merge(updates)
    assert rows(history.read()) == original_rows

    history.merge(updates)
    assert rows(history.read().filter("cert = 1"), "update_id") == [(1,)]
