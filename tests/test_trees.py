"""Tests comparing scores with direct tree traversal and SHAP values with the brute-force Shapley formula."""

import math
import random
from functools import cache
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import desc, lit

from tallyhouse.errors import MissingInputError, ModelError
from tallyhouse.ml import trees as tree_module
from tallyhouse.ml.features import FEATURES
from tallyhouse.ml.model import FraudModel
from tallyhouse.ml.trees import Node, TreeEnsemble
from tallyhouse.plans import scoring
from tallyhouse.sources.tables import read_table
from tests.support import get_data_dir, frame, raw, rows


def make_leaf(value, cover):
    return Node(None, None, None, None, value, cover)


# The first tree splits on `a` twice along one path; the second is a single leaf; neither splits on `c`.
SMALL_ENSEMBLE = TreeEnsemble(
    ("a", "b", "c"),
    [
        [
            Node(0, 5.0, 1, 2, None, 10),
            make_leaf(-1.0, 3),
            Node(1, 0.0, 3, 4, None, 7),
            make_leaf(0.5, 1),
            Node(0, 8.0, 5, 6, None, 6),
            make_leaf(2.0, 2),
            make_leaf(4.0, 4),
        ],
        [make_leaf(0.25, 10)],
    ],
)


def brute_force_shap(ensemble, row):
    """Return the row's log-odds, the base value and each feature's SHAP value by enumerating all feature subsets."""

    def evaluate_node(tree, node_index, subset):
        node = tree[node_index]
        if node.feature is None:
            return node.value
        if node.feature in subset:
            return evaluate_node(
                tree,
                node.below if row[node.feature] < node.threshold else node.above,
                subset,
            )
        return (
            sum(
                tree[child].cover * evaluate_node(tree, child, subset)
                for child in (node.below, node.above)
            )
            / node.cover
        )

    evaluate_subset = cache(
        lambda subset: sum(evaluate_node(tree, 0, subset) for tree in ensemble.trees)
    )
    all_features = frozenset(range(len(row)))
    shap_values = [
        sum(
            (
                evaluate_subset(frozenset(subset) | {feature})
                - evaluate_subset(frozenset(subset))
            )
            / len(row)
            / math.comb(len(row) - 1, size)
            for size in range(len(row))
            for subset in combinations(all_features - {feature}, size)
        )
        for feature in range(len(row))
    ]
    return evaluate_subset(all_features), evaluate_subset(frozenset()), shap_values


def test_small_trees_match_brute_force_including_at_thresholds(spark):
    points = [(a, b, 1.0) for a in (-999.0, 5.0, 7.9, 8.0) for b in (-1.0, 0.0)]
    output_columns = [
        SMALL_ENSEMBLE.log_odds(),
        SMALL_ENSEMBLE.attributions(),
        SMALL_ENSEMBLE.running_log_odds(0, 2),
        SMALL_ENSEMBLE.running_log_odds(1, 2),
    ]
    results_df = frame(spark, "a double, b double, c double", points).select(
        "*", *output_columns
    )
    for (
        *row,
        log_odds,
        shap_values,
        cumulative_log_odds,
        final_log_odds,
    ) in results_df.collect():
        expected_log_odds, base_value, expected_shap_values = brute_force_shap(
            SMALL_ENSEMBLE, row
        )
        assert (log_odds, cumulative_log_odds, final_log_odds) == (
            expected_log_odds,
            [log_odds - 0.25, log_odds],
            [log_odds],
        )
        assert SMALL_ENSEMBLE.base_value == pytest.approx(base_value)
        assert shap_values == pytest.approx(expected_shap_values, abs=1e-12)
        assert shap_values[2] == 0


def generate_random_tree(rng, depth):
    """Generate a perfect binary tree over four features. Thresholds repeat, so some leaves may be unreachable."""
    num_splits = 2**depth - 1
    nodes = [None] * num_splits + [
        make_leaf(rng.gauss(0, 1), rng.randint(1, 9)) for _ in range(num_splits + 1)
    ]
    for i in reversed(range(num_splits)):
        left, right = 2 * i + 1, 2 * i + 2
        cover = nodes[left].cover + nodes[right].cover
        nodes[i] = Node(
            rng.randrange(4), float(rng.randrange(1, 8)), left, right, None, cover
        )
    return nodes


def count_threshold_comparisons(monkeypatch, build_column):
    """Count the threshold comparisons made when evaluating an ensemble column on one batch."""
    comparisons = []

    class RecordingArray(np.ndarray):
        def __lt__(self, threshold):
            comparisons.append(threshold)
            return np.asarray(self) < threshold

    batch = np.array([[0.0, 6.0, 6.0, 9.0], [0.0, -1.0, 1.0, 1.0], [0.0] * 4]).view(
        RecordingArray
    )
    monkeypatch.setattr(
        TreeEnsemble, "_apply", lambda ensemble, compute, result_type: compute(batch)
    )
    build_column()
    return len(comparisons)


def test_shallow_and_deep_trees_match_brute_force(spark):
    rng = random.Random(3)
    ensemble = TreeEnsemble(
        ("a", "b", "c", "d"),
        [generate_random_tree(rng, depth) for depth in (0, 1, 3, 6, 6, 10)],
    )
    points = [[float(rng.randrange(9)) for _ in range(4)] for _ in range(61)]
    df = frame(spark, "a double, b double, c double, d double", points).coalesce(1)
    for *row, log_odds, shap_values in df.select(
        "*", ensemble.log_odds(), ensemble.attributions()
    ).collect():
        expected_log_odds, _, expected_shap_values = brute_force_shap(ensemble, row)
        assert [log_odds, *shap_values] == pytest.approx(
            [expected_log_odds, *expected_shap_values], abs=1e-12
        )


def test_attribution_evaluates_each_distinct_split_once_per_batch(monkeypatch):
    assert (
        count_threshold_comparisons(
            monkeypatch,
            TreeEnsemble(
                SMALL_ENSEMBLE.features, SMALL_ENSEMBLE.trees * 20
            ).attributions,
        )
        == 3
    )


def test_scoring_evaluates_each_distinct_split_once_per_batch(monkeypatch):
    assert (
        count_threshold_comparisons(
            monkeypatch,
            TreeEnsemble(SMALL_ENSEMBLE.features, SMALL_ENSEMBLE.trees * 20).log_odds,
        )
        == 3
    )


def test_one_batch_can_reach_hundreds_of_leaves(spark):
    midpoints = [
        (2 * step + 1) * 256 / 2**depth
        for depth in range(9)
        for step in range(2**depth)
    ]
    splits = [
        Node(0, threshold, 2 * i + 1, 2 * i + 2, None, 1)
        for i, threshold in enumerate(midpoints)
    ]
    floor_ensemble = TreeEnsemble(
        ("id",), [splits + [make_leaf(float(value), 1) for value in range(512)]]
    )
    scored_df = spark.range(515, numPartitions=1).select(
        "id", floor_ensemble.log_odds()
    )
    assert rows(scored_df) == [(value, min(value, 511)) for value in range(515)]


def test_request_shap_values_match_brute_force_and_reconstruct_fraud_probability(spark):
    data_dir = get_data_dir("sf0.001")
    ensemble = TreeEnsemble.from_table(
        read_table(spark, data_dir, "model_trees"), FEATURES
    )
    shap_lookup = {
        (row.request_id, row.feature): row
        for row in scoring.shap_values(spark, data_dir).collect()
    }
    decisions = sorted(
        scoring.score_request_batch(spark, data_dir).collect(),
        key=lambda row: row.fraud_probability,
    )
    assert len(shap_lookup) == len(FEATURES) * len(decisions)

    for decision in decisions:
        shap_rows = [shap_lookup[decision.request_id, name] for name in FEATURES]
        log_odds = shap_rows[0].base_value + sum(row.shap_value for row in shap_rows)
        assert 1 / (1 + math.exp(-log_odds)) == pytest.approx(
            decision.fraud_probability, abs=6e-5
        )
        if decision in (decisions[0], decisions[-1]):
            _, base_value, expected_shap_values = brute_force_shap(
                ensemble, [row.feature_value for row in shap_rows]
            )
            assert [row.shap_value for row in shap_rows] == [
                round(value, 6) for value in expected_shap_values
            ]
            assert shap_rows[0].base_value == round(base_value, 6)


def test_decision_reasons_are_top_positive_shap_values_for_unapproved_requests(spark):
    data_dir = get_data_dir("sf0.001")
    flagged_requests = rows(
        scoring.score_request_batch(spark, data_dir).filter("risk_band != 'Low'"),
        "request_id",
        "risk_band",
    )
    shap_rows = (
        scoring.shap_values(spark, data_dir)
        .filter("shap_value > 0")
        .orderBy(desc("shap_value"))
        .collect()
    )
    expected = [
        (
            request_id,
            band,
            rank,
            row.feature,
            row.feature_value,
            pytest.approx(row.shap_value, abs=1e-6),
        )
        for request_id, band in flagged_requests
        for rank, row in enumerate(
            [row for row in shap_rows if row.request_id == request_id][:3], 1
        )
    ]
    assert expected and rows(scoring.decision_reasons(spark, data_dir)) == expected


def test_feature_importance_is_mean_absolute_shap_over_all_rows(spark, tmp_path):
    trees_df = read_table(spark, get_data_dir("sf0.001"), "model_trees").filter(
        "tree_id % 20 = 0"
    )
    trees_df.write.parquet(f"{tmp_path}/model_trees")
    overrides = [{"c13": 40.0, "isfraud": None}] * 2 + [
        {"productcd": "w", "card4": None, "v258": math.inf}
    ]
    raw(spark, "card_transactions", overrides).write.parquet(
        f"{tmp_path}/card_transactions"
    )

    encoded_rows = [
        [10, 4, 3, 1, -999, -999, 40, *[-999] * 4],
        [10, -999, -999, 1, *[-999] * 7],
    ]
    duplicate_row_shap, unique_row_shap = (
        brute_force_shap(TreeEnsemble.from_table(trees_df, FEATURES), row)[2]
        for row in encoded_rows
    )
    expected = {
        name: (2 * abs(first) + abs(second)) / 3
        for name, first, second in zip(FEATURES, duplicate_row_shap, unique_row_shap)
    }

    ranked_features = (
        scoring.feature_importance(spark, str(tmp_path))
        .orderBy("importance_rank")
        .collect()
    )
    assert {row.feature: row.mean_abs_shap for row in ranked_features} == pytest.approx(
        expected
    )
    assert ranked_features == sorted(
        ranked_features, key=lambda row: (-row.mean_abs_shap, row.feature)
    )


def test_model_save_and_load_preserves_trees_and_category_codes(spark, tmp_path):
    model = FraudModel.from_trees(
        read_table(spark, get_data_dir("sf0.001"), "model_trees")
    )
    model.save(spark, str(tmp_path))
    loaded_model = FraudModel.load(spark, str(tmp_path))
    assert (loaded_model.trees, loaded_model.version, loaded_model.split) == (
        model.trees,
        model.version,
        None,
    )
    assert rows(loaded_model.codes.table) == rows(model.codes.table)


def test_missing_or_invalid_models_are_rejected_before_scoring(
    spark, tmp_path, monkeypatch
):
    trees_df = read_table(spark, get_data_dir("sf0.001"), "model_trees")
    with pytest.raises(MissingInputError):
        FraudModel.load(spark, str(tmp_path))
    with pytest.raises(ModelError, match="no trees"):
        FraudModel.from_trees(trees_df.filter(lit(False)))
    with pytest.raises(ModelError, match="unknown feature"):
        TreeEnsemble.from_table(trees_df, FEATURES[1:])
    monkeypatch.setattr(tree_module, "MAX_NODES", 100)
    with pytest.raises(ModelError, match="at most 100"):
        FraudModel.from_trees(trees_df)
