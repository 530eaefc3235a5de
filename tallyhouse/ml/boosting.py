"""Train gradient-boosted trees for fraud detection with MLlib. The test set is never used."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import array, col, posexplode_outer

from tallyhouse.errors import ModelError
from tallyhouse.ml.features import FEATURES, LABEL
from tallyhouse.ml.metrics import roc_auc
from tallyhouse.ml.split import SEED, Split
from tallyhouse.ml.trees import Node, TreeEnsemble
from tallyhouse.session import materialize, make_scratch_path


@dataclass(frozen=True)
class BoostingSettings:
    """Fraud model hyperparameters. Each round adds one tree. Training is deterministic for given data and settings."""

    max_rounds: int = 500
    max_depth: int = 6
    learning_rate: float = 0.05
    row_share: float = 0.8
    feature_share: float = 0.8
    seed: int = SEED
    # `boost_with_early_stopping` stops after this many rounds without an improvement in validation AUC.
    patience: int = 50
    # MLlib subsamples per partition, so the partition count affects the model. If None, `for_split` chooses it.
    partitions: int | None = None

    def for_split(self, split: Split) -> BoostingSettings:
        """Return a copy with the partition count set. The default is 5 for 100,000 fit rows and 448 for a billion."""
        return replace(
            self, partitions=self.partitions or math.isqrt(split.fit_rows // 5000) + 1
        )


@dataclass(frozen=True)
class LearningCurve:
    """Validation AUC after each boosting round, up to the stopping round."""

    auc_by_round: list[float]

    @property
    def best_auc(self) -> float:
        return max(self.auc_by_round)

    @property
    def best_round(self) -> int:
        """The smallest number of trees that achieves the best AUC."""
        return self.auc_by_round.index(self.best_auc) + 1


def boost(
    features_df: DataFrame,
    split: Split,
    settings: BoostingSettings = BoostingSettings(),
) -> TreeEnsemble:
    """Train an ensemble until the validation loss stops decreasing, with no minimum improvement.

    One noisy round can stop training prematurely. If it stops within `patience` rounds, retrain for that many rounds
    (up to `max_rounds`) and select the number of trees by validation AUC.
    """
    classifier = _build_classifier(settings).setParams(
        validationIndicatorCol="validates", validationTol=0.0
    )
    ensemble = _fit_ensemble(
        classifier, _prepare_training_data(features_df, split, settings)
    )
    min_rounds = min(settings.patience, settings.max_rounds)
    if len(ensemble.trees) >= min_rounds or not _has_auc(split):
        return ensemble
    return boost_with_early_stopping(
        features_df, split, replace(settings, max_rounds=min_rounds)
    )[0]


def boost_with_early_stopping(
    features_df: DataFrame,
    split: Split,
    settings: BoostingSettings = BoostingSettings(),
) -> tuple[TreeEnsemble, LearningCurve]:
    """Train until validation AUC has not improved for `patience` rounds. Return the best ensemble and learning curve.

    The sequence of trees is the same as in `boost`. Each pass over the validation set computes the exact AUC for all
    unevaluated rounds up to `patience` beyond the current best.
    """
    train_df = _prepare_training_data(features_df, split, settings).filter(
        ~col("validates")
    )
    if not _has_auc(split):
        raise ModelError("Too few rows: the validation part lacks a class")
    validation_df = materialize(features_df.filter(split.is_validation()))

    ensemble = TreeEnsemble(FEATURES, [])
    auc_by_round: list[float] = []
    stop_round = min(1 + settings.patience, settings.max_rounds)
    while len(auc_by_round) < stop_round:
        if len(ensemble.trees) < stop_round:
            ensemble = _fit_ensemble(
                _build_classifier(settings).setMaxIter(
                    _rounds_to_fit(stop_round, split, settings)
                ),
                train_df,
            )
        cumulative_log_odds = ensemble.running_log_odds(len(auc_by_round), stop_round)
        per_tree_df = validation_df.select(
            LABEL, posexplode_outer(cumulative_log_odds).alias("tree", "log_odds")
        )
        auc_by_round += [
            row.auc
            for row in sorted(
                roc_auc(per_tree_df, LABEL, "log_odds", by=["tree"]).collect()
            )
        ]
        stop_round = min(
            LearningCurve(auc_by_round).best_round + settings.patience,
            settings.max_rounds,
        )
    curve = LearningCurve(auc_by_round)
    return TreeEnsemble(FEATURES, ensemble.trees[: curve.best_round]), curve


def export_trees(
    spark: SparkSession, model: GBTClassificationModel, weights: Sequence[float]
) -> TreeEnsemble:
    """Export a fitted model's trees, scaled by `weights`. MLlib only exposes the nodes in its saved model format."""
    model_path = make_scratch_path(spark, "fitted-trees")
    model.save(model_path)

    def parse_node(node: Row, weight: float) -> Node:
        cover = node.impurityStats[0]
        if node.leftChild < 0:
            return Node(None, None, None, None, weight * node.prediction, cover)
        # MLlib routes values equal to the threshold to the left child, so use the next larger float.
        threshold = math.nextafter(node.split.leftCategoriesOrThreshold[0], math.inf)
        return Node(
            node.split.featureIndex,
            threshold,
            node.leftChild,
            node.rightChild,
            None,
            cover,
        )

    trees: list[list[Node]] = [[] for _ in weights]
    for tree_id, node in sorted(
        spark.read.parquet(f"{model_path}/data").select("treeID", "nodeData").collect()
    ):
        trees[tree_id].append(parse_node(node, weights[tree_id]))
    return TreeEnsemble(FEATURES, trees)


def _has_auc(split: Split) -> bool:
    return all(stratum.validation_rows for stratum in split.strata)


def _rounds_to_fit(min_rounds: int, split: Split, settings: BoostingSettings) -> int:
    """Choose a quarter, half or all of `max_rounds`, and at least `min_rounds`. This affects runtime, not results.

    MLlib has no warm start, so adding trees means refitting from scratch; the fixed seed reproduces the earlier trees.
    Larger datasets support more trees before overfitting, so they skip the short fits.
    """
    expected_rounds = max(min_rounds, math.isqrt(split.fit_rows) // 2)
    candidates = (settings.max_rounds // 4, settings.max_rounds // 2)
    return next(
        (rounds for rounds in candidates if rounds >= expected_rounds),
        settings.max_rounds,
    )


def _prepare_training_data(
    features_df: DataFrame, split: Split, settings: BoostingSettings
) -> DataFrame:
    """Materialize training rows in key order so sampling is reproducible across sessions, reruns and task retries."""
    if not (split.train_rows(0) and split.train_rows(1)):
        raise ModelError("Training needs both frauds and other transactions")
    partitioned_df = features_df.filter(~split.is_test()).repartition(
        settings.for_split(split).partitions, split.key
    )
    return materialize(partitioned_df.sortWithinPartitions(split.key)).select(
        array_to_vector(array(*FEATURES)).alias("features"),
        LABEL,
        split.class_weight().alias("weight"),
        split.is_validation().alias("validates"),
    )


def _build_classifier(settings: BoostingSettings) -> GBTClassifier:
    return GBTClassifier(
        labelCol=LABEL,
        weightCol="weight",
        maxIter=settings.max_rounds,
        maxDepth=settings.max_depth,
        stepSize=settings.learning_rate,
        subsamplingRate=settings.row_share,
        featureSubsetStrategy=str(settings.feature_share),
        seed=settings.seed,
    )


def _fit_ensemble(classifier: GBTClassifier, train_df: DataFrame) -> TreeEnsemble:
    model = classifier.fit(train_df)
    # MLlib's margin is half the log-odds.
    return export_trees(
        train_df.sparkSession, model, [2 * weight for weight in model.treeWeights]
    )
