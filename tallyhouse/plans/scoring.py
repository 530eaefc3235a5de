"""Scoring, evaluation and explainability for the production fraud model (the `model_trees` table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, trunc

from tallyhouse.functions.calendar import month_key, transaction_date
from tallyhouse.jobs import scoring
from tallyhouse.ml import explain, metrics, monitoring, requests
from tallyhouse.ml.features import KEY, LABEL
from tallyhouse.ml.model import FraudModel
from tallyhouse.session import materialize, repartition_small_scan
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.warehouse import Warehouse


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request's eleven fields and their ranges, report errors, and write the rejected requests."""
    validated_df = scoring.check_requests(
        read_table(spark, data_dir, "score_requests"), Warehouse.scratch(spark)
    )
    return validated_df.select("request_id", "valid", "errors")


def score_request_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the valid requests and write a risk band and recommended action for each."""
    model = _model(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    decisions_df = scoring.score_request_batch(
        read_table(spark, data_dir, "score_requests"), model, warehouse
    )
    return decisions_df.select(
        "request_id",
        "fraud_probability",
        "risk_band",
        "recommendation",
        "model_version",
    )


def score_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every raw transaction and assign it a risk band."""
    decisions_df = requests.decide(
        _read_transactions(spark, data_dir), _model(spark, data_dir), keep=[KEY, LABEL]
    )
    return decisions_df.drop("model_version")


def scored_fraud_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily fraud mart with the model's mean fraud probability."""
    model = _model(spark, data_dir)
    return scoring.scored_fraud_dashboard(
        _read_transactions(spark, data_dir), model, Warehouse.scratch(spark)
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC over all labelled transactions."""
    return scoring.check_auc(_load_scored_transactions(spark, data_dir))


def monthly_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the monthly ROC AUC to within 0.005 to monitor for model degradation."""
    scored_df = _load_scored_transactions(spark, data_dir).withColumn(
        "month", trunc(transaction_date("transactiondt"), "month")
    )
    auc_df = metrics.approximate_roc_auc(
        scored_df.filter(isnotnull("month")), LABEL, "log_odds", by=["month"]
    )
    return auc_df.withColumn("month", month_key("month")).withColumnsRenamed(
        {"month": "month_key", "auc": "approx_auc"}
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support, per class and averaged."""
    return metrics.classification_report(
        _load_scored_transactions(spark, data_dir), LABEL, "fraud_probability"
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix at the review, step-up and block thresholds."""
    return metrics.confusion_matrix(
        _load_scored_transactions(spark, data_dir), LABEL, "fraud_probability"
    )


def shap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact SHAP values for the eleven features of each valid request."""
    model = _model(spark, data_dir)
    return explain.shap_values(
        _load_valid_requests(spark, data_dir), model, "request_id"
    )


def decision_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three features that most increased the score of each request that is not approved."""
    model = _model(spark, data_dir)
    return explain.decision_reasons(
        _load_valid_requests(spark, data_dir), model, "request_id"
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by mean absolute SHAP value over all transactions."""
    model = _model(spark, data_dir)
    attributions_df = explain.attribute(_read_transactions(spark, data_dir), model)
    return explain.feature_importance(attributions_df, model.trees.features).drop(
        "explained_rows"
    )


def decision_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fraudulent and legitimate payments per risk band and action, for historical data and served requests."""
    model = _model(spark, data_dir)
    outcomes_df = read_table(spark, data_dir, "request_outcomes")
    requests_df = _load_valid_requests(spark, data_dir)
    return monitoring.decision_outcomes(
        _read_transactions(spark, data_dir), requests_df, outcomes_df, model
    )


def outcome_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure label delay and time to fraud detection for served requests, by risk band."""
    model = _model(spark, data_dir)
    outcomes_df = read_table(spark, data_dir, "request_outcomes")
    return monitoring.outcome_delay(
        _load_valid_requests(spark, data_dir), outcomes_df, model
    )


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed fraud rates across ten equal-width probability bins."""
    model = _model(spark, data_dir)
    return monitoring.score_calibration(_read_transactions(spark, data_dir), model)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature and score drift of served requests against historical transactions."""
    model = _model(spark, data_dir)
    return monitoring.feature_drift(
        _read_transactions(spark, data_dir),
        _load_valid_requests(spark, data_dir),
        model,
    )


def _model(spark: SparkSession, data_dir: str) -> FraudModel:
    return FraudModel.from_trees(read_table(spark, data_dir, "model_trees"))


def _load_valid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid requests. Materialize before filtering, as predicate pushdown would parse each body repeatedly."""
    deduplicated_df = requests.distinct_requests(
        read_table(spark, data_dir, "score_requests")
    )
    return requests.as_transactions(
        materialize(requests.validate_requests(deduplicated_df).drop("body"))
    )


def _read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, "card_transactions"))


def _load_scored_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir).score(
        _read_transactions(spark, data_dir), keep=[LABEL, "transactiondt"]
    )
