"""Test the CLI end to end, from landing files to reports."""

import pytest

from tallyhouse.cli import main
from tallyhouse.sources.delimited import write_csv
from tests.support import get_data_dir, raw, rows


@pytest.fixture
def run(spark, warehouse):
    return lambda *args: main(
        [*map(str, args), "--warehouse", warehouse.root, "--prefix", warehouse.prefix],
        spark,
    )


def test_pipeline_runs_from_landing_files_to_reports(
    spark, warehouse, run, tmp_path, capsys
):
    write_csv(
        raw(spark, "card_transactions", [{"isfraud": 1}] + [{}] * 19),
        str(tmp_path),
        "card_transactions",
    )
    write_csv(raw(spark, "txn_identity", []), str(tmp_path), "txn_identity")
    (tmp_path / "campaigns.csv").write_text(
        "age;job;contact;y\n30;admin.;cellular;yes\n"
    )
    assert run("load", "--landing", tmp_path) == 1

    filings_path = write_csv(raw(spark, "bank_filings", [{}]), str(tmp_path), "quarter")
    assert run("load", "--landing", tmp_path, "--filings", filings_path) == 0
    assert run("gate") == 0
    assert run("build-marts") == 0
    assert rows(
        warehouse.read("marts.mart_customer_360"), "billing_zip", "total_transactions"
    ) == [("315", 20)]
    assert (
        run(
            "sql",
            "SELECT concat('frauds=', sum(fraud_count)) FROM mart_fraud_dashboard",
        )
        == 0
    )
    assert "frauds=1" in capsys.readouterr().out
    assert run("publish-marts") == 0
    assert (
        run("sql", "SELECT red_count FROM mart_regulatory_summary", "--into", "reds")
        == 0
    )
    assert rows(warehouse.read("answers.reds")) == [(0,)]
    assert run("superseded", "raw.campaigns") == 0
    assert "raw/campaigns/000001" in capsys.readouterr().out
    assert run("load-extracts", "quarter", "--landing", tmp_path) == 0
    assert run("report", "npl_by_rag") == 0
    assert rows(warehouse.read("reports.npl_by_rag")) == [("Green", 1.0, 1)]


def test_quality_gate_fails_on_invalid_data(run, caplog):
    assert run("gate", "--data", get_data_dir("sf0.001")) == 1
    assert "transactions transactionid.unique" in caplog.text


def test_scoring_requires_model(warehouse, run, tmp_path):
    data_dir = get_data_dir("sf0.001")
    assert run("score", "--data", data_dir) == 1
    assert run("stream", "request-scorer", "--inbox", tmp_path, "--drain") == 1
    assert not warehouse.exists("scoring") and not warehouse.exists("streams")

    assert (
        run("score", "--data", data_dir, "--trees", f"{data_dir}/model_trees.parquet")
        == 0
    )
    assert (
        warehouse.read("scoring.decisions").count()
        > warehouse.read("rejects.score_requests").count()
        > 0
    )


def test_health_check_fails_until_model_is_released(run, tmp_path):
    data_dir = get_data_dir("sf0.001")
    label_args = (
        "label-decisions",
        "--requests",
        tmp_path,
        "--outcomes",
        tmp_path,
        "--drain",
    )
    assert run("health") == run(*label_args) == 1
    assert (
        run("release", "--data", data_dir, "--trees", f"{data_dir}/model_trees.parquet")
        == 0
    )
    assert run("health") == run(*label_args) == 0


@pytest.mark.parametrize(
    ("command", "output"),
    [
        ("samples", "samples"),
        ("load-guarded", "raw.card_transactions"),
        ("load-deliveries", "raw.delivery_ledger"),
        ("upsert-filings", "raw.filings"),
    ],
)
def test_data_dir_commands_write_expected_output(warehouse, run, command, output):
    assert run(command, "--data", get_data_dir("sf0.001")) == 0
    assert warehouse.exists(output)
