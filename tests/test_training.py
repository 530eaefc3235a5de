"""Tests for training, saving and reloading models, evaluated on held-out data."""

import random

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql.functions import array, col, exp, lit
from tallyhouse.ml.boosting import export_trees
from tallyhouse.ml.features import FEATURES, labelled_transactions
from tallyhouse.operators.staging import stg_campaigns
from tallyhouse.session import temporary_settings
from tallyhouse.sources.tables import read_table
from tests.support import get_data_dir, frame, raw, rows


@pytest.fixture(scope="module")
def transactions(spark):
    return labelled_transactions(
        read_table(spark, get_data_dir("sf0.01"), "card_transactions")
    )


@pytest.fixture(scope="module")
def small(spark):
    return labelled_transactions(
        read_table(spark, get_data_dir("sf0.001"), "card_transactions")
    )


def test_exported_tree_scores_match_mllib_including_at_thresholds(spark):
    def make_examples(labelled_amounts):
        columns = (
            col("amount") if name == "transactionamt" else lit(0.0) for name in FEATURES
        )
        df = (
            frame(spark, "amount double, label double", labelled_amounts)
            .select(*columns, "label")
            .toDF(*FEATURES, "label")
        )
        return df.withColumn("features", array_to_vector(array(*FEATURES)))

    model = GBTClassifier(maxIter=3, maxDepth=3).fit(
        make_examples([(-3.0, 0.0), (-1.0, 1.0), (1.0, 0.0), (2.0, 1.0)])
    )
    ensemble = export_trees(spark, model, [2 * weight for weight in model.treeWeights])
    predictions_df = model.transform(
        make_examples(
            [
                (x + offset, 0.0)
                for x in (-2.0, 0.0, 1.5)
                for offset in (-1e-9, 0.0, 1e-9)
            ]
        )
    )
    probabilities_df = predictions_df.select(
        vector_to_array("probability")[1], 1 / (1 + exp(-ensemble.log_odds()))
    )
    for mllib_probability, exported_probability in probabilities_df.collect():
        assert exported_probability == pytest.approx(mllib_probability)


def make_synthetic_transactions(spark, num_rows):
    """Generate synthetic transactions, labelled as fraud when four random features sum to more than 2."""
    rng = random.Random(1)
    samples = (
        {name: rng.random() for name in ("c1", "c6", "c13", "d1")}
        for _ in range(num_rows)
    )
    overrides = [
        {**features, "isfraud": int(sum(features.values()) > 2)} for features in samples
    ]
    return labelled_transactions(raw(spark, "card_transactions", overrides))


@pytest.fixture
def fitted_rounds(monkeypatch):
    """Record the number of trees (`maxIter`) requested in each `GBTClassifier.fit` call."""
    max_iters, original_fit = [], GBTClassifier.fit

    def recording_fit(classifier, train_df):
        max_iters.append(classifier.getMaxIter())
        return original_fit(classifier, train_df)

    monkeypatch.setattr(GBTClassifier, "fit", recording_fit)
    return max_iters
