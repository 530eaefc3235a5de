"""Tests for classification metrics against hand-computed values and a brute-force pairwise AUC."""

import random

import pytest
from tallyhouse.ml import metrics
from tallyhouse.plans import scoring, scoring_sql
from tests.support import assert_same_rows, get_data_dir, frame, rows, run_sql


def compute_pairwise_auc(samples):
    positives, negatives = (
        [score for label, score in samples if label == target_label]
        for target_label in (1, 0)
    )
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return (
        len(positives),
        len(negatives),
        (
            u_statistic / len(positives) / len(negatives)
            if positives and negatives
            else None
        ),
    )


def test_roc_auc_across_multiple_score_ranges_matches_pairwise_auc(spark, as_if_large):
    rng = random.Random(2)
    groups = {
        size: [(i % 2, round(rng.gauss(i % 2, 1), 1)) for i in range(size)]
        for size in (1, 40, 600)
    }
    all_rows = [(name, *row) for name in groups for row in groups[name]]
    scored_df = frame(spark, "group int, label int, score double", all_rows)
    expected_by_group = [
        (name, *compute_pairwise_auc(samples)) for name, samples in groups.items()
    ]
    assert_same_rows(
        rows(metrics.roc_auc(scored_df, "label", "score", by=["group"])),
        expected_by_group,
    )
    assert_same_rows(
        rows(metrics.roc_auc(scored_df, "label", "score")),
        [compute_pairwise_auc(sum(groups.values(), []))],
    )


def test_approximate_auc_is_exact_when_group_scores_fall_in_one_bin(spark):
    single_bin_rows = [("crowded", 0, 1e-6), ("crowded", 1, 2e-6)]
    other_rows = [("tied", 0, 0.5), ("tied", 1, 0.5), ("one class", 1, 0.5)]
    scored_df = frame(
        spark, "group string, label int, score double", single_bin_rows + other_rows
    )
    assert rows(
        metrics.approximate_roc_auc(scored_df, "label", "score", ["group"])
    ) == [
        ("crowded", 1, 1, 1.0),
        ("one class", 1, 0, None),
        ("tied", 1, 1, 0.5),
    ]


def test_approximate_monthly_auc_is_close_to_pairwise_auc(spark):
    data_dir = get_data_dir("sf0.01")
    _, monthly_samples = run_sql(
        "SELECT strftime(TIMESTAMP '2017-11-30' + to_seconds(transactiondt), '%Y-%m'), list([isfraud, m])"
        f" FROM ({scoring_sql.SCORED_TRANSACTIONS}) WHERE transactiondt IS NOT NULL GROUP BY 1",
        data_dir,
    )
    auc_by_month = {
        month: tuple(stats)
        for month, *stats in rows(scoring.monthly_auc_approx(spark, data_dir))
    }
    assert auc_by_month == {
        month: pytest.approx(compute_pairwise_auc(samples), abs=0.005)
        for month, samples in monthly_samples
    }


def test_probability_at_threshold_predicts_no_fraud_and_empty_cells_are_zero(spark):
    scored_df = frame(
        spark, "label int, p double", [(1, 0.5), (0, 0.1), (0, 0.1), (0, 0.1), (2, 0.9)]
    )
    matrix = rows(metrics.confusion_matrix(scored_df, "label", "p"))
    assert [count for *_, count in matrix] == [3, 0, 0, 1, 3, 0, 1, 0, 3, 0, 1, 0]
    expected = [
        ("0", 0.75, 1.0, 6 / 7, 3),
        ("1", 0.0, 0.0, 0.0, 1),
        ("accuracy", 0.75, 0.75, 0.75, 4),
        ("macro avg", 0.375, 0.5, 3 / 7, 4),
        ("weighted avg", 0.5625, 0.75, 9 / 14, 4),
    ]
    assert_same_rows(
        rows(metrics.classification_report(scored_df, "label", "p")), expected
    )
