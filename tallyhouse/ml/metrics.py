"""Binary classification metrics. Rows whose label is not 0 or 1 are excluded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    rint,
    spark_partition_id,
    stack,
    struct,
    try_divide,
    when,
)

from tallyhouse.functions.bands import PROBABILITY_THRESHOLDS
from tallyhouse.operators.joins import skew_safe_join
from tallyhouse.session import materialize_with_metrics

# Target ROC AUC for a fraud model.
TARGET_AUC = 0.85
# Probabilities above this threshold are classified as fraud.
DECISION_CUTOFF = 0.5


def roc_auc(
    scored_df: DataFrame, label: str, score: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute `positives`, `negatives` and the exact `auc`, overall or per group. AUC is null if a class is missing.

    AUC is the fraction of positive-negative pairs in which the positive scores higher, with ties counted as half.
    """
    return _auc_from_counts(_count_by_score(scored_df, label, col(score), by), by)


def approximate_roc_auc(
    scored_df: DataFrame,
    label: str,
    log_odds: str,
    by: Sequence[str],
    tolerance: float = 0.005,
    bin_width: float = 0.001,
) -> DataFrame:
    """Approximate `roc_auc` within `tolerance`, shuffling only a score histogram. Group keys must be non-null.

    Only pairs in the same bin can be misranked, so the histogram also gives an error bound. Groups whose bound exceeds
    the tolerance are recomputed exactly.
    """
    has_distinct_scores = F.min(log_odds) < F.max(log_odds)
    bins_df = _count_by_score(
        scored_df,
        label,
        rint(col(log_odds) / bin_width),
        by,
        is_mixed=has_distinct_scores,
    )
    pair_error_bound = when(
        col("is_mixed"), col("positives") / 2 * col("negatives")
    ).otherwise(0.0)
    auc_df = _auc_from_counts(
        bins_df.withColumn("doubt", pair_error_bound), by, also_sum=["doubt"]
    )
    exceeds_tolerance = col("doubt") > col("positives") * tolerance * col("negatives")
    auc_df, metrics = materialize_with_metrics(
        auc_df, loose=count_if(exceeds_tolerance)
    )
    result_df = auc_df.filter(~exceeds_tolerance).drop("doubt")
    if metrics["loose"]:
        recompute_df = skew_safe_join(
            scored_df, auc_df.filter(exceeds_tolerance), by, "left_semi"
        )
        result_df = result_df.unionByName(roc_auc(recompute_df, label, log_odds, by))
    return result_df


def meets_target(auc: Column | str) -> Column:
    """Check whether the AUC is non-null and at least `TARGET_AUC`."""
    return coalesce(auc, lit(0.0)) >= TARGET_AUC


def confusion_matrix(
    scored_df: DataFrame, label: str, probability: str, cutoffs: Sequence[float] = ()
) -> DataFrame:
    """Return the `row_count` of all four cells at each cutoff. Cutoffs default to the risk band thresholds."""
    cells = (
        struct(
            lit(round(cutoff * 100)).alias("cutoff_pct"),
            lit(actual).alias("label"),
            lit(predicted).alias("prediction"),
            _count_confusion_cell(label, probability, cutoff, actual, predicted).alias(
                "row_count"
            ),
        )
        for cutoff in cutoffs or sorted(PROBABILITY_THRESHOLDS.values())
        for actual in (0, 1)
        for predicted in (0, 1)
    )
    return (
        _filter_labelled(scored_df, label)
        .agg(array(*cells).alias("cells"))
        .select(inline("cells"))
    )


def confusion_counts(
    scored_df: DataFrame, label: str, probability: str, cutoff: float = DECISION_CUTOFF
) -> DataFrame:
    """Return one row with `true_positives`, `false_positives`, `true_negatives` and `false_negatives`."""
    cells = {
        "true_positives": (1, 1),
        "false_positives": (0, 1),
        "true_negatives": (0, 0),
        "false_negatives": (1, 0),
    }
    counts = (
        _count_confusion_cell(label, probability, cutoff, *cell).alias(name)
        for name, cell in cells.items()
    )
    return _filter_labelled(scored_df, label).agg(*counts)


def class_scores(tp_col: str, fp_col: str, fn_col: str) -> list[Column]:
    """Compute precision, recall and F1 from a class's confusion counts. A zero denominator yields 0."""
    predicted = col(tp_col) + col(fp_col)
    actual = col(tp_col) + col(fn_col)
    return [
        _divide_or_zero(col(tp_col), predicted),
        _divide_or_zero(col(tp_col), actual),
        _divide_or_zero(col(tp_col) * 2, predicted + actual),
    ]


def classification_report(
    scored_df: DataFrame, label: str, probability: str, cutoff: float = DECISION_CUTOFF
) -> DataFrame:
    """Report per-class precision, recall, F1 and support, plus accuracy and the macro and weighted averages."""
    negatives = col("true_negatives") + col("false_positives")
    positives = col("true_positives") + col("false_negatives")
    total = negatives + positives
    negative_scores = class_scores(
        "true_negatives", "false_negatives", "false_positives"
    )
    positive_scores = class_scores(
        "true_positives", "false_positives", "false_negatives"
    )
    score_pairs = list(zip(negative_scores, positive_scores))
    report_rows = {
        "0": [*negative_scores, negatives],
        "1": [*positive_scores, positives],
        "accuracy": [
            *[_divide_or_zero(col("true_positives") + col("true_negatives"), total)]
            * 3,
            total,
        ],
        "macro avg": [*((neg + pos) / 2 for neg, pos in score_pairs), total],
        "weighted avg": [
            *(
                _divide_or_zero(neg * negatives + pos * positives, total)
                for neg, pos in score_pairs
            ),
            total,
        ],
    }
    values = (
        value
        for name, metrics in report_rows.items()
        for value in (lit(name), *metrics)
    )
    report_df = confusion_counts(scored_df, label, probability, cutoff).select(
        stack(lit(len(report_rows)), *values)
    )
    return report_df.toDF(
        "line", "precision_score", "recall_score", "f1_score", "support"
    )


def _filter_labelled(scored_df: DataFrame, label: str) -> DataFrame:
    return scored_df.filter(col(label).isin(0, 1))


def _count_confusion_cell(
    label: str, probability: str, cutoff: float, actual: int, predicted: int
) -> Column:
    return count_if(
        (col(label) == actual) & ((col(probability) > cutoff) == bool(predicted))
    )


def _divide_or_zero(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def _count_by_score(
    scored_df: DataFrame,
    label: str,
    score: Column,
    by: Sequence[str],
    **extra_aggs: Column,
) -> DataFrame:
    aggs = {
        "positives": count_if(col(label) == 1),
        "negatives": count_if(col(label) == 0),
        **extra_aggs,
    }
    grouped = _filter_labelled(scored_df, label).groupBy(*by, score.alias("level"))
    return grouped.agg(*(column.alias(name) for name, column in aggs.items()))


def _auc_from_counts(
    counts_df: DataFrame, by: Sequence[str], also_sum: Sequence[str] = ()
) -> DataFrame:
    """Compute AUC from class counts per score, without enumerating positive-negative pairs.

    Scores are range-partitioned and concordant pairs are counted within each partition in parallel. Each positive also
    outranks all negatives in earlier partitions, so cross-partition pairs need only one summary row per partition.
    """
    positives = col("positives").cast("double")
    negatives = col("negatives")
    sums = [F.sum(name).alias(name) for name in ("positives", "negatives", *also_sum)]

    def cumulative_negatives(partition_cols: Sequence[str], order_col: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(order_col)
        return F.sum(negatives).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    partition_totals_df = (
        counts_df.repartitionByRange(*by, "level")
        .withColumn("range", spark_partition_id())
        .withColumn(
            "wins",
            positives * (cumulative_negatives([*by, "range"], "level") - negatives / 2),
        )
        .groupBy(*by, "range")
        .agg(*sums, F.sum("wins").alias("wins"))
    )
    totals_df = (
        partition_totals_df.withColumn(
            "wins",
            col("wins") + positives * (cumulative_negatives(by, "range") - negatives),
        )
        .groupBy(*by)
        .agg(*sums, F.sum("wins").alias("wins"))
        .fillna(0, ["positives", "negatives"])
    )
    return totals_df.withColumn("auc", try_divide("wins", positives * negatives)).drop(
        "wins"
    )
