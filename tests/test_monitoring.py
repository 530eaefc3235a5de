"""Tests for outcome labelling, drift, device reports and the backtest against hand-computed results."""

from datetime import datetime

import pytest

from tallyhouse.functions import bands
from tallyhouse.ml import monitoring
from tallyhouse.ml.features import FEATURES, REQUEST_CATEGORIES, CategoryCodes
from tallyhouse.ml.model import FraudModel
from tallyhouse.ml.trees import Node, TreeEnsemble
from tallyhouse.operators.backtest import suppression_backtest
from tallyhouse.operators.identity import fraud_by_device
from tallyhouse.operators.staging import stg_transactions
from tallyhouse.sources import schemas
from tallyhouse.streaming.increments import read_parquet_stream
from tallyhouse.streaming.scoring import DecisionLabeller
from tests.support import NAN, raw, make_request_body, rows


@pytest.fixture
def model(spark):
    """Return a single-tree model that blocks transaction amounts of 100 or more and approves the rest."""
    tree = [
        Node(0, 100.0, 1, 2, None, 2.0),
        *(Node(None, None, None, None, value, 1.0) for value in (-5.0, 5.0)),
    ]
    return FraudModel(
        TreeEnsemble(FEATURES, [tree]), CategoryCodes.of(spark, REQUEST_CATEGORIES)
    )


def requests(spark, amounts):
    records = [
        {"request_id": key, "body": make_request_body(TransactionAmt=amount)}
        for key, amount in amounts.items()
    ]
    return raw(spark, "score_requests", records)


def reports(spark, outcomes):
    records = [
        (outcome_id, key, datetime(2020, 1, day), label)
        for outcome_id, key, day, label in outcomes
    ]
    return raw(
        spark,
        "request_outcomes",
        [dict(zip(schemas.REQUEST_OUTCOMES, record)) for record in records],
    )


def test_calibration_reports_predicted_and_observed_rates(spark, model):
    history = [
        (500.0, 1),
        (500.0, 0),
        (500.0, 2),
        (10.0, 1),
        (10.0, 0),
        (10.0, 0),
        (None, 0),
        (10.0, None),
    ]
    transactions = raw(
        spark,
        "card_transactions",
        [{"transactionamt": a, "isfraud": label} for a, label in history],
    )
    assert rows(monitoring.score_calibration(transactions, model)) == [
        (1, 4, 1, pytest.approx(0.669285), 25.0),
        (10, 2, 1, pytest.approx(99.330715), 50.0),
    ]
    assert monitoring.score_calibration(transactions.limit(0), model).count() == 0


def test_late_arriving_request_joins_latest_outcome_after_restart(
    spark, model, warehouse, tmp_path
):
    batches = [
        ({1: 20}, [(5, 2, 9, 1), (6, None, 1, 1), (7, 3, 1, 1)]),
        ({1: 20, 2: 200, 3: -1}, [(8, 2, 1, 0), (9, 2, 20, None)]),
    ]
    for amounts, outcomes in batches:
        requests(spark, amounts).write.parquet(
            str(tmp_path / "score_requests"), "append"
        )
        reports(spark, outcomes).write.parquet(
            str(tmp_path / "request_outcomes"), "append"
        )
        labeller = DecisionLabeller(warehouse, model)
        table_names = ("score_requests", "request_outcomes")
        streams = (
            read_parquet_stream(spark, str(tmp_path / name), schemas.TABLES[name])
            for name in table_names
        )
        labeller.start(*streams, drain=True).awaitTermination()
    labelled_rows = rows(
        labeller.labelled_decisions(),
        "request_id",
        "risk_band",
        "outcome_id",
        "isfraud",
    )
    assert labelled_rows == [(1, "Low", None, None), (2, "Critical", 5, 1)]


def test_duplicate_identity_rows_do_not_cause_join_fan_out(spark):
    transactions = raw(
        spark, "card_transactions", [{"isfraud": 1}, {"transactionid": 1}, {}, {}]
    )
    versions = [
        (1, NAN, "tablet"),
        (1, 5.0, "mobile"),
        (1, 5.0, "mobile"),
        (1, 6.0, "desktop"),
        (3, 1.0, None),
    ]
    devices = raw(
        spark,
        "txn_identity",
        [dict(zip(("transactionid", "id_01", "devicetype"), row)) for row in versions],
    )
    assert rows(fraud_by_device(stg_transactions(transactions), devices)) == [
        (False, "unknown", "unknown", 1, 0, 0.0),
        (True, "mobile", "unknown", 2, 1, 50.0),
        (True, "unknown", "unknown", 1, 0, 0.0),
    ]


def test_backtest_uses_eligibility_as_of_previous_batch_including_shifts_from_other_segments(
    spark,
):
    # Zip 1 has a 100% fraud rate. Among n segments its z-score is (n - 1) / sqrt(n): 1.15 for n = 3, 2.47 for n = 8.
    zips_by_batch = {10: [1, 2, 3], 20: [1, None], 35: [4, 5, 6, 7, 8], 40: [1, 1, 2]}
    overrides = [
        {
            "batch_no": batch,
            "addr1": zip_code and float(zip_code),
            "isfraud": int(zip_code == 1),
        }
        for batch, zip_codes in zips_by_batch.items()
        for zip_code in zip_codes
    ]
    assert rows(
        suppression_backtest(raw(spark, "card_transactions", overrides)).drop(
            "fraud_rate_pct"
        )
    ) == [
        (10, "Unknown", 0, 3, 1),
        (20, bands.REVIEW, 1, 1, 1),
        (20, "Unknown", 0, 1, 0),
        (35, "Unknown", 0, 5, 0),
        (40, bands.ELIGIBLE, 7, 1, 0),
        (40, bands.SUPPRESS, 1, 2, 2),
    ]
