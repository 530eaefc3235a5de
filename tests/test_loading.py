"""Tests for the loaders, using small synthetic input files."""

from dataclasses import replace
from functools import partial

import pytest
from pyspark.sql.functions import col

from tallyhouse.errors import MissingInputError
from tallyhouse.jobs import deliveries, loading
from tallyhouse.plans import regulatory
from tallyhouse.sources import schemas
from tallyhouse.sources.delimited import read_csv
from tests.support import NAN, raw, rows


@pytest.fixture
def landed(tmp_path):
    (tmp_path / "card_transactions.csv").write_text(
        "TransactionID,isFraud,V9\n1,1,a\n2,0,b\n,0,c\n"
    )
    (tmp_path / "txn_identity.csv").write_text(
        "TransactionID,DeviceType\n1,mobile\n1,desktop\n,tablet\n9,watch\n"
    )
    (tmp_path / "bank_filings.csv").write_text(
        "NPERFV,LNLSNET,CERT\n6,100,1.0\nn/a,100,2.0\n"
    )
    (tmp_path / "campaigns.csv").mkdir()
    (tmp_path / "campaigns.csv" / "sound.csv").write_text("age;y\n30;yes\n30;yes\n")
    (tmp_path / "campaigns.csv" / "unsound.csv").write_text("y;age\nno;40\nmaybe;121\n")
    return loading.LandedFiles.under(str(tmp_path))


def test_loads_all_sources_and_failed_loader_preserves_existing_table(
    landed, warehouse, caplog
):
    first_results = loading.load_all_sources(landed, warehouse)
    second_results = loading.load_all_sources(
        replace(landed, filings=f"{landed.filings}.absent"), warehouse
    )

    assert [(run.status, run.stored_rows) for run in first_results] == [
        ("PASSED", 2),
        ("PASSED", 2),
        ("PASSED", 4),
    ]
    assert [(run.status, run.stored_rows) for run in second_results] == [
        ("PASSED", 2),
        ("FAILED", 2),
        ("PASSED", 4),
    ]
    assert "not found" in second_results[1].error
    assert rows(warehouse.read(loading.TRANSACTIONS)) == [
        (None, 0, "c", None),
        (1, 1, "a", "desktop"),
        (1, 1, "a", "mobile"),
        (2, 0, "b", None),
    ]
    assert rows(warehouse.read(loading.REGULATORY), "cert_number", "rag_status") == [
        (1, "Red"),
        (2, "Unknown"),
    ]
    [(file_id, reason)] = rows(warehouse.read(loading.REJECTED_CALL_FILES))
    assert file_id.endswith("unsound.csv")
    assert (
        reason
        == "1 of 2 records with an outcome other than yes or no; 1 of 2 records with no age from 0 to 120"
    )
    assert reason in caplog.text


def test_write_failure_does_not_stop_remaining_loaders(landed, warehouse, tmp_path):
    (tmp_path / "mixed").mkdir()
    (tmp_path / "mixed" / "one.csv").write_text("NPERFV,LNLSNET\n6,100\n")
    (tmp_path / "mixed" / "two.csv").write_text("LNLSNET,NPERFV\n100,6\n")
    results = loading.load_all_sources(
        replace(landed, filings=str(tmp_path / "mixed")), warehouse
    )
    assert [(run.status, run.stored_rows) for run in results] == [
        ("PASSED", 2),
        ("FAILED", 0),
        ("PASSED", 4),
    ]


def test_reload_from_malformed_file_reports_filename_and_preserves_existing_rows(
    landed, warehouse, tmp_path
):
    original_rows = rows(loading.load_regulatory(landed.filings, warehouse))
    lines = [
        "NPERFV,LNLSNET,INSTNAME",
        *["1,100,Sound"] * 10,
        '1,100,"Unclosed',
        *["1,100,Sound"] * 989,
    ]
    (tmp_path / "broken.csv").write_text("\n".join(lines))
    reload = partial(loading.load_regulatory, str(tmp_path / "broken.csv"), warehouse)
    assert (
        "broken.csv"
        in loading.run_loader("reload", loading.REGULATORY, reload, warehouse).error
    )
    assert rows(warehouse.read(loading.REGULATORY)) == original_rows
    assert (
        rows(regulatory.regulatory_filings(warehouse.spark, warehouse.path("raw")))
        == original_rows
    )


def test_state_reports_depend_only_on_warehouse_tables(spark, warehouse, tmp_path):
    with pytest.raises(MissingInputError):
        regulatory.state_losses(spark, warehouse.path("raw"))
    (tmp_path / "filings.csv").write_text(
        "REPDTE,CERT,NETINC,NPERFV,LNLSNET,STNAME\n7,1,-1,1,9,Ohio\n7,2,-1,1,9,\n"
    )
    assert "state_name" not in loading.load_regulatory(str(tmp_path), warehouse).columns
    assert rows(regulatory.state_losses(spark, warehouse.path("raw"))) == [
        (7, "Ohio", 1, 1, 1)
    ]
    assert rows(regulatory.loss_makers_by_region(spark, warehouse.path("raw"))) == [
        (7, "Ohio", 1)
    ]


def test_extract_schema_is_inferred_from_all_rows(warehouse, tmp_path):
    lines = [
        "whole,late,huge,text,none",
        *[" +1,1,1,007,"] * 2000,
        "-2,NaN,9223372036854775808, é,",
    ]
    (tmp_path / "extract.csv").write_text("\n".join(lines))
    with pytest.raises(MissingInputError):
        loading.load_extracts(
            {"things": str(tmp_path), "others": str(tmp_path / "absent")}, warehouse
        )
    assert not warehouse.exists("raw")
    assert rows(
        loading.load_extracts({"things": str(tmp_path)}, warehouse).drop("table_name")
    ) == [
        ("huge", "double", 0, 2001, 1.0, 2.0**63, None),
        ("late", "double", 1, 2000, 1.0, 1.0, None),
        ("none", "double", 2001, 0, None, None, None),
        ("text", "string", 0, 2001, None, None, 6002),
        ("whole", "bigint", 0, 2001, -2.0, 1.0, None),
    ]


def test_writes_nothing_when_input_or_loan_column_is_missing(landed, warehouse):
    with pytest.raises(MissingInputError):
        loading.load_transactions(
            landed.transactions, f"{landed.identity}.absent", warehouse
        )
    with pytest.raises(MissingInputError, match="lnlsnet, nperfv"):
        loading.load_regulatory(landed.identity, warehouse)
    assert not warehouse.exists("raw")


def test_deduplicated_load_keeps_earliest_row_and_fills_nulls(spark, warehouse):
    versions = [
        {"transactiondt": None},
        {"transactiondt": 9, "d15": NAN, "isfraud": None},
        {"transactiondt": 10},
    ]
    transactions = raw(
        spark, "card_transactions", [{"transactionid": 1, **v} for v in versions] + [{}]
    )
    devices = raw(
        spark,
        "txn_identity",
        [{"transactionid": 1, "deviceinfo": info} for info in (None, "b", "")],
    )
    loaded_df = loading.load_deduplicated_transactions(transactions, devices, warehouse)
    expected = [(1, -999, -999, ""), (4, 0, -999, "unknown")]
    assert rows(loaded_df, "transactionid", "isfraud", "d15", "deviceinfo") == expected
    assert all(None not in row for row in rows(loaded_df))


def test_reconciliation_reports_join_fan_out(spark, warehouse):
    transactions = raw(
        spark, "card_transactions", [{"transactionid": key} for key in (1, 1, 2, None)]
    )
    devices = raw(
        spark, "txn_identity", [{"transactionid": key} for key in (1, 1, 9, 9, None)]
    )
    assert rows(loading.reconcile_counts(transactions, devices, warehouse)) == [
        (4, 6, 2, 1, 3, False)
    ]


def test_samples_take_first_rows_and_skip_missing_datasets(spark, warehouse):
    transactions = raw(
        spark, "card_transactions", [{"batch_no": 2}, {"transactionid": None}, {}]
    )
    paths = loading.write_samples(
        {"card_transactions": transactions}, warehouse, rows=2
    )
    assert list(paths) == ["card_transactions"]
    sample = read_csv(spark, paths["card_transactions"], schemas.CARD_TRANSACTIONS)
    assert rows(sample) == rows(transactions.filter("batch_no = 1"))


@pytest.fixture
def offered(spark):
    return raw(
        spark,
        "card_transactions",
        [{"transactionid": 7, "batch_no": batch} for batch in (1, 1, 2, 3, 3, 4)],
    )


def test_load_interrupted_before_ledger_commit_resumes_without_duplicates(
    offered, warehouse, monkeypatch
):
    deliveries.load_deliveries(offered.filter("batch_no <= 2"), warehouse, fresh=True)
    with monkeypatch.context() as patch:
        patch.setattr(deliveries, "report_frame", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            deliveries.load_deliveries(offered, warehouse, per_write=1)
    assert rows(deliveries.read_stored_deliveries(warehouse), "batch_no") == [
        (1,),
        (1,),
        (2,),
    ]

    assert deliveries.load_deliveries(offered, warehouse, per_write=1) == 2
    assert deliveries.load_deliveries(offered, warehouse) == 0
    assert rows(deliveries.read_stored_deliveries(warehouse)) == rows(offered)
    assert rows(deliveries.read_ledger(warehouse)) == [(1, 2), (2, 1), (3, 2), (4, 1)]


def test_full_refresh_overwrites_existing_table(spark, offered, warehouse):
    assert rows(deliveries.read_stored_deliveries(warehouse)) == []
    deliveries.load_deliveries(
        offered.withColumn("batch_no", col("batch_no") + 3), warehouse
    )
    deliveries.load_deliveries(offered, warehouse, fresh=True)
    assert rows(spark.read.parquet(warehouse.path(deliveries.DELIVERIES))) == rows(
        offered
    )


def test_load_fails_on_null_batch_number(spark, warehouse):
    with pytest.raises(MissingInputError, match="no batch_no"):
        deliveries.load_deliveries(
            raw(spark, "card_transactions", [{}, {"batch_no": None}]), warehouse
        )
