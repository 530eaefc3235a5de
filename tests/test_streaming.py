"""Tests for streaming queries with restarts, late data and replayed micro-batches."""

from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.errors import MissingInputError
from tallyhouse.jobs.filings import FilingHistory
from tallyhouse.ml.model import FraudModel
from tallyhouse.operators import risk
from tallyhouse.operators.staging import stg_transactions
from tallyhouse.sources import schemas
from tallyhouse.sources.tables import read_table
from tallyhouse.streaming.alerts import ControlGapMonitor
from tallyhouse.streaming.filings import FilingUpserter
from tallyhouse.streaming.increments import StreamStorage, read_parquet_stream
from tallyhouse.streaming.scoring import RequestScorer
from tallyhouse.streaming.transactions import (
    DailyFraudAggregator,
    BatchValidator,
    TransactionDeduplicator,
    CustomerMartUpdater,
)
from tests.support import (
    SECONDS_PER_DAY,
    get_data_dir,
    frame,
    raw,
    make_request_body,
    rows,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends rows to the source directory and runs the stream until all input is processed."""

    def run_stream(stream, table, overrides=None):
        if overrides is not None:
            raw(spark, table, overrides).coalesce(2).write.parquet(
                str(tmp_path), "append"
            )
        stream.start(
            read_parquet_stream(spark, str(tmp_path), schemas.TABLES[table]), drain=True
        ).awaitTermination()

    return run_stream


def test_deduplication_keeps_first_arrival_when_micro_batch_is_replayed(
    warehouse, deliver, monkeypatch
):
    deduplicator = TransactionDeduplicator(warehouse)
    original_append = StreamStorage.append
    initial_rows = [(1, 2, 1), (1, 1, 9), (1, 1, 8), (None, 1, 1)]
    late_rows = [(1, 3, 0), (1, 1, 8), (2, 3, -5), (2, 3, -5)]
    initial_rows, late_rows = (
        [
            dict(zip(["transactionid", "batch_no", "transactiondt"], row))
            for row in batch
        ]
        for batch in (initial_rows, late_rows)
    )

    deliver(deduplicator, "card_transactions", initial_rows)
    with monkeypatch.context() as patch:
        patch.setattr(
            StreamStorage, "append", lambda *args: original_append(*args) or 1 / 0
        )
        with pytest.raises(StreamingQueryException):
            deliver(deduplicator, "card_transactions", late_rows)
    deliver(deduplicator, "card_transactions")

    assert rows(
        deduplicator.transactions(), "transactionid", "batch_no", "transactiondt"
    ) == [(1, 1, 8), (2, 3, -5)]


def test_late_rows_are_aggregated_by_event_date_with_exact_sums(warehouse, deliver):
    aggregator = DailyFraudAggregator(warehouse)
    deliver(
        aggregator,
        "card_transactions",
        [{"transactionamt": 1.002}, {"transactiondt": 400 * SECONDS_PER_DAY}],
    )
    deliver(
        aggregator,
        "card_transactions",
        [{"transactionamt": 0.003, "isfraud": 1}, {"transactiondt": None}],
    )
    assert rows(aggregator.figures()) == [
        (date(2017, 12, 1), "W", "visa", 2, 1, 50.0, 1.01),
        (date(2019, 1, 4), "W", "visa", 1, 0, 0.0, 10.0),
    ]


def test_streaming_mart_matches_batch_mart_after_each_micro_batch(
    spark, warehouse, deliver
):
    updater = CustomerMartUpdater(warehouse)
    ingested_rows = []
    first_batch = [{"addr1": float(zip_code)} for zip_code in range(12)] + [
        {"addr1": 0.0, "isfraud": 1}
    ]
    second_batch = [
        {"addr1": float(zip_code), "isfraud": 1} for zip_code in range(20, 26)
    ]
    for batch, expected_band in [(first_batch, "Critical"), (second_batch, "Low")]:
        deliver(updater, "card_transactions", batch)
        ingested_rows += batch
        profile_df = risk.customer_risk_profile(
            stg_transactions(raw(spark, "card_transactions", ingested_rows))
        )
        assert rows(updater.mart()) == rows(risk.mart_customer_360(profile_df))
        assert (
            updater.mart().filter("billing_zip = '0'").first().risk_band
            == expected_band
        )


def test_valid_batches_are_accepted_and_invalid_batches_are_fully_quarantined(
    warehouse, deliver
):
    def make_batch(batch_no, *invalid_rows):
        valid_rows = [{"transactionid": i, "isfraud": int(i == 0)} for i in range(20)]
        return [{**row, "batch_no": batch_no} for row in (*valid_rows, *invalid_rows)]

    validator = BatchValidator(warehouse)
    deliver(
        validator,
        "card_transactions",
        make_batch(3) + make_batch(1, {"transactionid": 5}),
    )
    deliver(validator, "card_transactions", make_batch(2))
    assert rows(validator.report().groupBy("batch_no", "accepted").count()) == [
        (1, False, 9),
        (2, True, 9),
        (3, True, 9),
    ]
    assert rows(validator.accepted().groupBy("batch_no").count()) == [(2, 20), (3, 20)]
    assert rows(validator.quarantined().groupBy("batch_no").count()) == [(1, 21)]


def test_each_request_gets_one_response_and_invalid_requests_do_not_fail_stream(
    spark, warehouse, deliver
):
    scorer = RequestScorer(
        warehouse,
        FraudModel.from_trees(
            read_table(spark, get_data_dir("sf0.001"), "model_trees")
        ),
    )
    # The truncated body is synthetic test data.
    bodies = [
        make_request_body(),
        '{"Transa',
        make_request_body(C1=-1),
        make_request_body(),
    ]
    requests = [
        {"request_id": i, "received_at": datetime(2019, 8, 1), "body": body}
        for i, body in enumerate(bodies)
    ]
    deliver(scorer, "score_requests", requests[:2] * 2)
    deliver(scorer, "score_requests", requests)
    assert rows(scorer.answers(), "request_id", "status", "errors", "risk_band") == [
        (0, "scored", "", "Low"),
        (1, "rejected", "body", None),
        (2, "rejected", "C1", None),
        (3, "scored", "", "Low"),
    ]


@pytest.mark.parametrize(("band", "alerted"), [("High", [(1,), (3,)]), ("Medium", [])])
def test_offer_to_suppressed_segment_emits_one_alert(
    spark, warehouse, deliver, band, alerted
):
    customers_df = frame(
        spark,
        "billing_zip string, card_network string, risk_band string",
        [("9", "visa", band)],
    )
    monitor = ControlGapMonitor(warehouse, customers_df)
    contacts = [
        {"contact_id": i, "billing_zip": zip_code, "card_network": "visa"}
        for i, zip_code in enumerate("8989")
    ]
    deliver(monitor, "offer_contacts", contacts[:2] * 2)
    deliver(monitor, "offer_contacts", contacts)
    assert rows(monitor.alerts(), "contact_id") == alerted


def test_upsert_ignores_late_arriving_older_filing(spark, warehouse, deliver):
    def make_update(update_id, day, cert=1):
        return {
            "update_id": update_id,
            "received_at": datetime(2026, 7, day),
            "cert": cert,
            "repdte": 20260331,
        }

    upserter = FilingUpserter(warehouse)
    history = FilingHistory(warehouse)
    with pytest.raises(MissingInputError):
        deliver(upserter, "filing_updates", [make_update(1, 20)])
    history.replace(raw(spark, "bank_filings", [{}, {}]))
    deliver(upserter, "filing_updates")
    deliver(
        upserter,
        "filing_updates",
        [make_update(2, 10), make_update(3, 10, cert=None), make_update(4, 10, cert=7)],
    )
    assert rows(history.read(), "cert", "update_id") == [(1, 1), (2, None), (7, 4)]
    assert rows(upserter.rejects(), "update_id") == [(3,)]
