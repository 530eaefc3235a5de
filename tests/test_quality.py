"""Tests for data quality rules, the quality gate and profiling."""

import pytest

from tallyhouse.errors import QualityError
from tallyhouse.jobs.refresh import quality_gate
from tallyhouse.operators import profiling, quality
from tallyhouse.operators.expectations import evaluate, expect_in_set, expect_unique
from tallyhouse.plans import quality as quality_plans
from tallyhouse.plans.common_sql import TRANSACTIONS_WITHOUT_NAN
from tests.support import NAN, get_data_dir, frame, raw, rows, run_sql

VALID_TRANSACTIONS = [{"isfraud": 1}] + [{}] * 19


def failures(report):
    return rows(report.filter("NOT success"), "column_name", "rule", "unexpected_count")


def test_reports_every_failed_rule_with_unexpected_count(spark):
    edge_cases = [
        {"transactionid": 1},
        {"transactionid": None},
        {"transactionid": None},
        {"transactionamt": NAN},
    ]
    edge_cases += [
        {"transactionamt": amount} for amount in (0.01, 50_000.0, 50_000.01)
    ] + [{"isfraud": 2}]
    assert failures(
        quality.run_transactions_suite(
            raw(spark, "card_transactions", VALID_TRANSACTIONS + edge_cases)
        )
    ) == [
        ("isfraud", "in_set", 1),
        ("isfraud", "mean_between", 0),
        ("transactionamt", "between", 1),
        ("transactionamt", "not_null", 1),
        ("transactionid", "not_null", 2),
        ("transactionid", "unique", 2),
    ]


def test_missing_column_fails_only_its_own_rules(spark):
    report = quality.run_transactions_suite(
        raw(spark, "card_transactions", VALID_TRANSACTIONS).drop("transactionid")
    )
    assert report.count() == 9
    assert failures(report) == [
        ("transactionid", rule, 0) for rule in ("exists", "not_null", "unique")
    ]


def test_empty_table_fails_only_aggregate_rules(spark):
    assert failures(
        quality.run_transactions_suite(raw(spark, "card_transactions", []))
    ) == [("isfraud", "mean_between", 0)]
    assert failures(quality.run_campaigns_suite(raw(spark, "campaigns", []))) == [
        ("y", "unique_share", 0)
    ]


def test_tolerance_is_exact_fraction_of_non_null_rows(spark):
    values = [
        (n_valid, code)
        for n_valid in (95, 94)
        for code in ["W"] * n_valid + ["x"] * (100 - n_valid) + [None] * 50
    ]
    report = evaluate(
        frame(spark, "good int, code string", values),
        [expect_in_set("code", ["W"], 0.95)],
        ["good"],
    )
    assert rows(report, "good", "element_count", "success") == [
        (94, 150, False),
        (95, 150, True),
    ]


def test_uniqueness_is_evaluated_per_group(spark):
    ids = frame(spark, "batch int, id int", [(1, 7), (2, 7), (2, 8), (2, 8), (2, 8)])
    assert rows(
        evaluate(ids, [expect_unique("id")], ["batch"]), "batch", "unexpected_count"
    ) == [(1, 0), (2, 3)]


def test_null_age_passes_range_rule_but_fails_preload_checks(spark):
    calls = raw(spark, "campaigns", [{"age": None}, {"y": "yes"}])
    assert failures(quality.run_campaigns_suite(calls)) == [("age", "not_null", 1)]
    assert rows(quality.preload_checks(calls)) == [(2, 0, 1, False, 50.0)]


def test_quality_gate_passes_valid_data_and_reports_failed_rules(spark):
    transactions = raw(spark, "card_transactions", VALID_TRANSACTIONS)
    quality_gate(transactions, raw(spark, "campaigns", [{}])).enforce()

    result = quality_gate(
        transactions, raw(spark, "campaigns", [{"y": "Yes", "age": 16}])
    )
    assert rows(result.summary) == [
        ("all", 17, 15, 2, False, "age.between,y.in_set"),
        ("campaigns", 8, 6, 2, False, "age.between,y.in_set"),
        ("transactions", 9, 9, 0, True, ""),
    ]
    with pytest.raises(QualityError, match="campaigns age.between: 1 of 1 rows"):
        result.enforce()


def test_mart_checks_use_weighted_overall_rate_and_reject_rates_above_100(spark):
    fraud_mart = frame(
        spark,
        "fraud_rate_pct double, total_transactions bigint",
        [(200.0, 1), (0.0, 99)],
    )
    report = quality.mart_plausibility(
        fraud_mart, frame(spark, "response_rate_pct double", [(100.0,)])
    )
    assert failures(report) == [("fraud_rate_pct", "between", 1)]
    assert rows(report, "observed_value") == [(None,), (None,), (2.0,)]


def test_approximate_distinct_counts_are_within_three_percent(spark):
    data_dir = get_data_dir("sf0.1")
    columns, [non_null_counts, distinct_counts] = run_sql(
        f"WITH t AS ({TRANSACTIONS_WITHOUT_NAN}) SELECT count(COLUMNS(*)) FROM t"
        " UNION ALL SELECT count(DISTINCT COLUMNS(*)) FROM t ORDER BY batch_no DESC",
        data_dir,
    )
    profile = {
        row.column_name: row
        for row in quality_plans.unique_share_approx(spark, data_dir).collect()
    }
    for (name, _), exact_non_null, exact_distinct in zip(
        columns, non_null_counts, distinct_counts, strict=True
    ):
        assert profile[name].non_null_count == exact_non_null
        assert profile[name].approx_distinct == pytest.approx(exact_distinct, rel=0.03)
        assert profile[name].unique_share <= 1


def test_unique_share_is_null_when_all_values_are_missing(spark):
    df = frame(spark, "empty double, zero double", [(NAN, 0.0), (None, -0.0)])
    assert rows(profiling.unique_share_approx(df)) == [
        ("empty", 2, 0, 0, None),
        ("zero", 0, 2, 1, 0.5),
    ]
