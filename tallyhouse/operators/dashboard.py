"""Dashboard metrics over the daily fraud mart. Rates are computed as ratios of sums rather than averages of rates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    inline,
    isnotnull,
    lit,
    struct,
    trunc,
    when,
)

from tallyhouse.functions import bands
from tallyhouse.functions.calendar import month_key
from tallyhouse.functions.exact import percent, rounded_sum
from tallyhouse.operators.joins import skew_safe_join
from tallyhouse.operators.ranking import with_row_number
from tallyhouse.operators.risk import DASHBOARD_KEYS
from tallyhouse.operators.rollups import (
    TOTAL,
    with_prior_month_value,
    aggregate_by_each_dimension,
)


def overall_fraud_rate(mart_df: DataFrame) -> DataFrame:
    """Compute the weighted fraud rate and the unweighted mean of row-level rates, which small groups inflate."""
    totals_df = mart_df.agg(
        *_count_aggregates(),
        _fraud_rate_pct().alias("weighted_pct"),
        avg("fraud_rate_pct").alias("unweighted_pct"),
    )
    return totals_df.fillna(0, ["total_transactions", "fraud_count"])


def fraud_by_network(mart_df: DataFrame) -> DataFrame:
    """Rank card networks by fraud count."""
    networks_df = mart_df.groupBy("card_network").agg(
        *_count_aggregates(), _fraud_rate_pct().alias("fraud_rate_pct")
    )
    ranked_df = with_row_number(
        networks_df, [desc("fraud_count"), "card_network"], "rank_no"
    )
    return ranked_df.withColumn("rank_no", col("rank_no").cast("int"))


def fraud_kpis(
    mart_df: DataFrame,
    by: Sequence[str] = ("month_key", "product_code", "card_network"),
) -> DataFrame:
    """Aggregate transactions, fraud rate and volume by any mart columns or `month_key`, and flag high-risk groups."""
    kpis_df = (
        mart_df.withColumn("month_key", month_key("txn_date"))
        .groupBy(*by)
        .agg(*_kpi_aggregates())
    )
    return kpis_df.withColumn(
        "high_risk_flag", bands.high_risk_flag("fraud_count", "total_transactions")
    )


def executive_overview(mart_df: DataFrame) -> DataFrame:
    """Aggregate transactions, fraud rate and volume overall, by month and by product."""
    levels = {"month_key": "month", "product_code": "product"}
    rollup_df = aggregate_by_each_dimension(
        mart_df.withColumn("month_key", month_key("txn_date")),
        list(levels),
        _kpi_aggregates(),
    )
    return rollup_df.select(
        bands.map_values("dimension", levels, TOTAL).alias("level"),
        *(
            when(col("dimension") == name, col("dimension_value")).alias(name)
            for name in levels
        ),
        "total_transactions",
        "fraud_count",
        "fraud_rate_pct",
        "total_volume",
    ).fillna(0)


def yoy_volume_change(mart_df: DataFrame) -> DataFrame:
    """Compute the year-over-year percentage change in monthly volume; 0 if there is no prior-year volume."""
    monthly_df = _aggregate_by_month(
        mart_df, rounded_sum("total_volume").alias("total_volume")
    )
    with_prior_df = with_prior_month_value(
        monthly_df, "total_volume", 12, "prior_year_volume"
    )
    change_pct = percent(
        col("total_volume") - col("prior_year_volume"), "prior_year_volume"
    )
    return with_prior_df.withColumn(
        "yoy_volume_change_pct", coalesce(change_pct, lit(0.0))
    )


def mom_fraud_rate_change(mart_df: DataFrame) -> DataFrame:
    """Compute the month-over-month fraud rate change. A previous calendar month with no rows is treated as 0."""
    monthly_df = _aggregate_by_month(mart_df, _fraud_rate_pct().alias("fraud_rate_pct"))
    with_prior_df = with_prior_month_value(
        monthly_df, "fraud_rate_pct", 1, "prev_fraud_rate_pct"
    ).fillna(0.0)
    return with_prior_df.withColumn(
        "change_points", col("fraud_rate_pct") - col("prev_fraud_rate_pct")
    )


def risk_band_mix(mart_df: DataFrame) -> DataFrame:
    """Return each risk band's share of transactions and its display colour."""
    band_totals_df = mart_df.groupBy("risk_band").agg(*_count_aggregates())
    # There are at most five bands, so it is safe to collect them into one row with the grand total.
    collected_df = band_totals_df.agg(
        collect_list(struct("*")).alias("bands"),
        F.sum("total_transactions").alias("overall"),
    )
    return collected_df.select(inline("bands"), "overall").select(
        *band_totals_df.columns,
        percent("total_transactions", "overall").alias("share_pct"),
        bands.band_color("risk_band").alias("band_color"),
    )


def fraud_matrix(mart_df: DataFrame) -> DataFrame:
    """Pivot fraud rates to one row per network and one column per risk band; null where there are no transactions."""
    band_cols = {
        band: f"{band.lower()}_pct" for band in (*bands.RISK_BANDS, bands.UNKNOWN_BAND)
    }
    return (
        mart_df.groupBy("card_network")
        .pivot("risk_band", list(band_cols))
        .agg(_fraud_rate_pct())
        .withColumnsRenamed(band_cols)
    )


def cross_filter_by_band(mart_df: DataFrame, selection_df: DataFrame) -> DataFrame:
    """Filter the mart to the risk bands of the selected segments, without duplicating rows."""
    selected_bands_df = (
        selection_df.select("risk_band")
        .filter(col("risk_band").isin(*bands.RISK_BANDS))
        .distinct()
    )
    return mart_df.join(broadcast(selected_bands_df), "risk_band", "left_semi").select(
        *mart_df.columns
    )


def fraud_with_regulatory(mart_df: DataFrame, summary_df: DataFrame) -> DataFrame:
    """Left join the mart to the regulatory summary on exact date. Regulatory metrics are null for unmatched dates."""
    metric_cols = [
        "institution_count",
        "average_npl_ratio",
        "average_tier1_capital_ratio",
        "red_count",
    ]
    regulatory_df = summary_df.select(
        col("report_date").alias("txn_date"), *metric_cols
    )
    joined_df = skew_safe_join(mart_df, regulatory_df, ["txn_date"], "left")
    return joined_df.select(
        *DASHBOARD_KEYS, "total_transactions", "fraud_count", *metric_cols
    )


def _count_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("total_transactions", "fraud_count")]


def _fraud_rate_pct() -> Column:
    return percent(F.sum("fraud_count"), F.sum("total_transactions"))


def _kpi_aggregates() -> list[Column]:
    rate = coalesce(_fraud_rate_pct(), lit(0.0))
    return [
        *_count_aggregates(),
        rate.alias("fraud_rate_pct"),
        rounded_sum("total_volume").alias("total_volume"),
    ]


def _aggregate_by_month(mart_df: DataFrame, aggregate: Column) -> DataFrame:
    return (
        mart_df.filter(isnotnull("txn_date"))
        .groupBy(trunc("txn_date", "month").alias("month"))
        .agg(aggregate)
    )
