"""Production model monitoring: decision outcomes once labels arrive, and feature drift in the meantime."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    datediff,
    floor,
    isnotnull,
    least,
    lit,
    spark_partition_id,
    struct,
    try_divide,
    when,
)

from tallyhouse.functions import bands
from tallyhouse.functions.cleaning import MISSING_NUMBER, finite
from tallyhouse.ml.features import FEATURES, LABEL
from tallyhouse.ml.model import FraudModel
from tallyhouse.session import materialize, report_frame

SOURCES = ("history", "served")

# Days after a request at which label completeness is measured.
LABEL_HORIZONS = (7, 30, 90)


def latest_labelled_outcome() -> Column:
    """Build an aggregate that selects the latest outcome report labelled 0 or 1, or null if there is none."""
    return F.max(
        when(col(LABEL).isin(0, 1), struct("reported_at", "outcome_id", LABEL))
    )


def decision_outcomes(
    history_df: DataFrame,
    served_df: DataFrame,
    outcomes_df: DataFrame,
    model: FraudModel,
) -> DataFrame:
    """Compute the count, value and share of fraudulent and legitimate payments per source and risk band.

    `served_df` has one transaction row per valid request. Each request takes the label of its latest labelled outcome.
    """
    labels_df = outcomes_df.groupBy("request_id").agg(
        latest_labelled_outcome()[LABEL].alias(LABEL)
    )
    payments_df = _union_history_and_requests(
        history_df, served_df.join(labels_df, "request_id", "left"), LABEL
    )
    scored_df = model.score(payments_df, keep=["source", "transactionamt", LABEL])

    amount = when(finite("transactionamt") > 0, col("transactionamt"))
    classes = {"fraud": col(LABEL) == 1, "honest": col(LABEL) == 0}
    totals_df = scored_df.groupBy(
        "source", bands.probability_band("fraud_probability").alias("risk_band")
    ).agg(
        *(
            count_if(condition).alias(f"{name}_count")
            for name, condition in classes.items()
        ),
        (count("*") - count_if(col(LABEL).isin(0, 1))).alias("unlabelled_count"),
        *(
            F.sum(when(condition, amount)).alias(f"{name}_value")
            for name, condition in classes.items()
        ),
    )
    spine_rows = [
        (source, *band_action)
        for source in SOURCES
        for band_action in bands.ACTION_BY_BAND.items()
    ]
    spine_df = report_frame(
        history_df.sparkSession,
        spine_rows,
        "source string, risk_band string, recommendation string",
    )

    def pct_of_source(count_col: str) -> Column:
        return try_divide(
            100.0 * col(count_col), F.sum(count_col).over(Window.partitionBy("source"))
        )

    report_df = spine_df.join(
        broadcast(totals_df), ["source", "risk_band"], "left"
    ).fillna(0)
    return report_df.withColumns(
        {f"{name}_share_pct": pct_of_source(f"{name}_count") for name in classes}
    )


def outcome_delay(
    served_df: DataFrame, outcomes_df: DataFrame, model: FraudModel
) -> DataFrame:
    """Compute mean label delay and the share of frauds reported within each horizon, per risk band with requests.

    Metrics for requests more recent than this delay understate fraud. Delays run to the latest labelled outcome in
    calendar days, and are 0 if it predates the request. Averages and percentages over no rows are null.
    """
    reports_df = outcomes_df.groupBy("request_id").agg(
        latest_labelled_outcome().alias("report")
    )
    scored_df = model.score(served_df, keep=["request_id", "received_at"]).join(
        reports_df, "request_id", "left"
    )
    days = datediff(
        col("report.reported_at").cast("date"), col("received_at").cast("date")
    )
    delay = when(days < 0, 0).otherwise(days)
    is_fraud = col("report")[LABEL] == 1

    def pct_reported_within(horizon: int) -> Column:
        return try_divide(
            100.0 * count_if(is_fraud & (delay <= horizon)), count_if(is_fraud)
        )

    return scored_df.groupBy(
        bands.probability_band("fraud_probability").alias("risk_band")
    ).agg(
        count("*").alias("requests"),
        count("report").alias("decided_count"),
        count_if(is_fraud).alias("fraud_count"),
        avg(delay).alias("avg_delay_days"),
        *(
            pct_reported_within(horizon).alias(f"frauds_within_{horizon}d_pct")
            for horizon in LABEL_HORIZONS
        ),
    )


def score_calibration(
    transactions_df: DataFrame, model: FraudModel, num_bins: int = 10
) -> DataFrame:
    """Compare predicted and observed fraud rates in `num_bins` equal-width probability bins, numbered from 1.

    Risk bands treat the score as a probability, but class weighting during training leaves it uncalibrated. Only
    transactions labelled 0 or 1 are counted, including duplicates. Bins include their lower bound, the last bin also
    includes 1, and empty bins are omitted.
    """
    scored_df = model.score(transactions_df.filter(col(LABEL).isin(0, 1)), keep=[LABEL])
    bin_no = least(floor(col("fraud_probability") * num_bins) + 1, lit(num_bins)).cast(
        "int"
    )
    return scored_df.groupBy(bin_no.alias("bin_no")).agg(
        count("*").alias("total_transactions"),
        F.sum(LABEL).alias("fraud_count"),
        (100 * avg("fraud_probability")).alias("predicted_rate_pct"),
        (100 * avg(LABEL)).alias("observed_rate_pct"),
    )


def feature_drift(
    history_df: DataFrame, served_df: DataFrame, model: FraudModel
) -> DataFrame:
    """Compute per-source known and missing counts and the exact `ks_distance` for each feature and the log-odds.

    `ks_distance` is the Kolmogorov-Smirnov statistic. Value counts are range-partitioned, and each partition's
    cumulative counts are offset by the totals of earlier partitions, so no feature has to go through a single task.
    """
    feature_names = [*FEATURES, "log_odds"]
    encoded_df = model.codes.encode(
        _union_history_and_requests(history_df, served_df)
    ).withColumn("log_odds", model.trees.log_odds())
    long_df = encoded_df.unpivot("source", feature_names, "feature", "value")
    value = when(
        (col("value") != MISSING_NUMBER) | (col("feature") == "log_odds"), col("value")
    ).alias("value")
    counts_df = long_df.groupBy("feature", value).agg(
        *(count_if(col("source") == src).alias(src) for src in SOURCES)
    )
    partitioned_df = materialize(
        counts_df.repartitionByRange("feature", "value").withColumn(
            "range", spark_partition_id()
        )
    )

    def count_values(src: str, is_known: bool) -> Column:
        return F.sum(when(isnotnull("value") == is_known, col(src)).otherwise(0))

    feature_window = Window.partitionBy("feature")
    totals_df = partitioned_df.groupBy("feature", "range").agg(
        *(count_values(src, True).alias(src) for src in SOURCES)
    )
    # Small enough to broadcast: at most one row per feature and partition.
    offsets_df = totals_df.select(
        "feature",
        "range",
        *(
            (F.sum(src).over(feature_window.orderBy("range")) - col(src)).alias(
                f"{src}_before"
            )
            for src in SOURCES
        ),
        *(F.sum(src).over(feature_window).alias(f"{src}_total") for src in SOURCES),
    )
    range_window = Window.partitionBy("feature", "range").orderBy("value")
    history_cdf, served_cdf = (
        try_divide(
            col(f"{src}_before") + count_values(src, True).over(range_window),
            f"{src}_total",
        )
        for src in SOURCES
    )
    count_aggs = {
        f"{src}_{kind}": count_values(src, kind == "known")
        for src in SOURCES
        for kind in ("known", "missing")
    }
    drift_df = (
        partitioned_df.join(broadcast(offsets_df), ["feature", "range"])
        .withColumn("gap", F.abs(history_cdf - served_cdf))
        .groupBy("feature")
        .agg(
            *(agg.alias(name) for name, agg in count_aggs.items()),
            F.max("gap").alias("ks_distance"),
        )
    )
    spine_df = report_frame(
        history_df.sparkSession, [(name,) for name in feature_names], "feature string"
    )
    return spine_df.join(broadcast(drift_df), "feature", "left").fillna(
        0, list(count_aggs)
    )


def _union_history_and_requests(
    history_df: DataFrame, served_df: DataFrame, *extra_cols: str
) -> DataFrame:
    tagged_history_df, tagged_served_df = (
        df.select(lit(source).alias("source"), *FEATURES, *extra_cols)
        for source, df in zip(SOURCES, (history_df, served_df))
    )
    return tagged_history_df.union(tagged_served_df)
