"""Predict whether a campaign call leads to a subscription, using only features available before the call."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, isnotnull, log2, rint, when

from tallyhouse.errors import ModelError
from tallyhouse.functions import bands
from tallyhouse.functions.cleaning import finite
from tallyhouse.ml.split import Split
from tallyhouse.session import materialize

KEY = "campaign_contact_id"
LABEL = "subscribed"

# Staged columns used as model inputs. Call duration is the strongest predictor, but is only known after the call,
# so it is excluded to avoid target leakage.
RESPONSE_FEATURES = (
    "customer_age",
    "job_category",
    "marital_status",
    "education_level",
    "contact_channel",
    "contact_month",
    "contact_day",
    "num_contacts_this_campaign",
    "days_since_prev_contact",
    "num_prev_contacts",
    "prev_campaign_outcome",
    "euribor_3m_rate",
)

# Value of `days_since_prev_contact` for customers with no previous contact.
NEVER_CONTACTED_SENTINEL = 999


def fit_response_model(
    calls_df: DataFrame, split: Split, hash_buckets: int = 2**12
) -> PipelineModel:
    """Fit a logistic regression on the training split of the staged calls.

    Feature hashing avoids collecting a category vocabulary or dropping rows with unseen values. Calls with the same
    features and label are pre-aggregated, so each solver iteration scans weighted distinct rows instead of all calls.
    Set `hash_buckets` well above the number of distinct feature values, as colliding values share a coefficient.
    """
    if not (split.train_rows(0) and split.train_rows(1)):
        raise ModelError("Training needs both subscriptions and refusals")
    stages = [
        FeatureHasher(
            inputCols=list(RESPONSE_FEATURES),
            outputCol="features",
            numFeatures=hash_buckets,
        ),
        LogisticRegression(labelCol=LABEL, weightCol="count", regParam=0.02, tol=1e-4),
    ]
    weighted_df = (
        _bucketize_features(calls_df.filter(~split.is_test()))
        .groupBy(LABEL, *RESPONSE_FEATURES)
        .count()
    )
    return Pipeline(stages=stages).fit(materialize(weighted_df))


def score_responses(calls_df: DataFrame, model: PipelineModel) -> DataFrame:
    """Return the ID, label and `response_probability` of each staged call."""
    probability = vector_to_array(col("probability"))[1]
    return model.transform(_bucketize_features(calls_df)).select(
        KEY, LABEL, probability.alias("response_probability")
    )


def _bucketize_features(calls_df: DataFrame) -> DataFrame:
    """Bucket numeric features so a linear model can fit nonlinear effects, e.g. high response at both age extremes."""
    bucket_cols = {
        "customer_age": when(
            isnotnull("customer_age"), bands.age_segment("customer_age")
        ),
        "num_contacts_this_campaign": ceil(log2("num_contacts_this_campaign")),
        "days_since_prev_contact": col("days_since_prev_contact")
        == NEVER_CONTACTED_SENTINEL,
        "num_prev_contacts": ceil(log2("num_prev_contacts")),
        "euribor_3m_rate": rint(finite("euribor_3m_rate")),
    }
    categorical_cols = (
        bucket_cols.get(name, col(name)).cast("string").alias(name)
        for name in RESPONSE_FEATURES
    )
    return calls_df.select(KEY, LABEL, *categorical_cols)
