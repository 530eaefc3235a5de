"""Bank regulatory filings: loan quality, capital adequacy, and the named metrics used in reports."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    floor,
    isnotnull,
    last_day,
    least,
    lit,
    make_date,
    row_number,
    try_divide,
    when,
)

from tallyhouse.errors import MissingInputError
from tallyhouse.functions import bands
from tallyhouse.functions.calendar import filing_date
from tallyhouse.functions.cleaning import parse_double, replace_nan_with_null
from tallyhouse.functions.exact import rounded_percent, rounded_ratio
from tallyhouse.operators.ranking import top_per_group
from tallyhouse.operators.rollups import aggregate_by_each_dimension

# Maps the regulator's field names to regulatory table columns. The "_k" suffix means thousands of USD.
COLUMN_NAMES = {
    "repdte": "report_date",
    "cert": "cert_number",
    "instname": "institution_name",
    "asset": "total_assets_k",
    "dep": "total_deposits_k",
    "netinc": "net_income_k",
    "intinc": "interest_income_k",
    "nonii": "noninterest_income_k",
    "lnlsnet": "net_loans_k",
    "nperfv": "noncurrent_loans_k",
    "tier1rbc": "tier1_capital_ratio",
}
LOAN_FIELDS = ("lnlsnet", "nperfv")
STATE = "state_name"

# Calendar quarter-end dates as MMdd, and the status of a bank with no filing for a quarter end.
QUARTER_ENDS = (331, 630, 930, 1231)
ABSENT = "Absent"

# The named dimensions, facts, metrics and filters of the regulatory table.
DIMENSIONS = ("cert_number", "rag_status", "report_date")
FACTS = {
    "total_assets": "total_assets_k",
    "total_deposits": "total_deposits_k",
    "net_income": "net_income_k",
    "net_loans": "net_loans_k",
    "npl_ratio": "npl_ratio_pct",
    "tier1_capital_ratio": "tier1_capital_ratio",
}
METRICS: Mapping[str, Callable[[], Column]] = {
    "institution_count": lambda: count("cert_number"),
    "average_npl_ratio": lambda: avg(FACTS["npl_ratio"]),
    "average_tier1_capital_ratio": lambda: avg(FACTS["tier1_capital_ratio"]),
    "total_assets_sum": lambda: F.sum(FACTS["total_assets"]),
    "total_deposits_sum": lambda: F.sum(FACTS["total_deposits"]),
}
FILTERS: Mapping[str, Callable[[], Column]] = {
    "all": lambda: lit(True),
    "green_institutions": lambda: col("rag_status") == "Green",
    "high_risk_institutions": lambda: col("rag_status") == "Red",
}


def select_regulatory(filings: DataFrame, with_state: bool = False) -> DataFrame:
    """Select and rename the known fields that are present. Loan fields are parsed as doubles, or null if invalid."""
    column_mapping = {**COLUMN_NAMES, "stname": STATE} if with_state else COLUMN_NAMES
    return replace_nan_with_null(filings).select(
        *(
            (
                parse_double(col(field).cast("string"))
                if field in LOAN_FIELDS
                else col(field)
            ).alias(name)
            for field, name in column_mapping.items()
            if field in filings.columns
        )
    )


def regulatory_table(filings: DataFrame, with_state: bool = False) -> DataFrame:
    """Return raw filings with their non-performing loan (NPL) ratio and its red, amber or green (RAG) status."""
    return (
        select_regulatory(filings, with_state)
        .withColumn(
            "npl_ratio_pct", try_divide("noncurrent_loans_k", "net_loans_k") * 100
        )
        .withColumn("rag_status", bands.rag_status("npl_ratio_pct"))
    )


def stage_regulatory(regulatory: DataFrame) -> DataFrame:
    """Cast filing columns for analysis and add return on assets and the capital adequacy ratio (`car`)."""
    return regulatory.select(
        filing_date("report_date").alias("report_date"),
        col("cert_number").cast("string"),
        "institution_name",
        *(
            col(name).cast("double")
            for name in ("total_assets_k", "total_deposits_k", "net_income_k")
        ),
        "npl_ratio_pct",
        "rag_status",
        (try_divide("net_income_k", "total_assets_k") * 100).alias("roa_pct"),
        col("tier1_capital_ratio").alias("car"),
    )


def apply_regulatory_filter(regulatory: DataFrame, filter_name: str) -> DataFrame:
    """Return the filings that match a named filter."""
    return regulatory.filter(FILTERS[filter_name]())


def query_metrics(
    regulatory: DataFrame,
    metrics: Sequence[str] = tuple(METRICS),
    by: Sequence[str] = (),
    filter_name: str = "all",
) -> DataFrame:
    """Apply a named filter and aggregate the requested metrics by the given dimensions."""
    return (
        apply_regulatory_filter(regulatory, filter_name)
        .groupBy(*by)
        .agg(*_metric_aggregates(metrics))
    )


def regulatory_metrics(regulatory: DataFrame) -> DataFrame:
    """Compute every metric overall and by each dimension, for each filter, in a single pass over the filings."""
    matching_filters = array(
        *(when(condition(), name) for name, condition in FILTERS.items())
    )
    per_filter = regulatory.withColumn("filter_name", explode(matching_filters)).filter(
        isnotnull("filter_name")
    )
    return aggregate_by_each_dimension(
        per_filter, DIMENSIONS, _metric_aggregates(), within=["filter_name"]
    )


def metrics_by_status(regulatory: DataFrame) -> DataFrame:
    """Compute the row count and every metric per RAG status."""
    return regulatory.groupBy("rag_status").agg(
        count("*").alias("row_count"), *_metric_aggregates()
    )


def mart_regulatory_summary(regulatory: DataFrame) -> DataFrame:
    """Compute every metric and the status counts per report date. Missing and invalid dates are grouped under null."""
    status_counts = (
        count_if(col("rag_status") == status).alias(f"{status.lower()}_count")
        for status in bands.RAG_STATUSES
    )
    return regulatory.groupBy(filing_date("report_date").alias("report_date")).agg(
        *_metric_aggregates(), *status_counts
    )


def npl_by_rag(regulatory: DataFrame) -> DataFrame:
    """Return the mean NPL ratio and the filing count per status, highest ratio first."""
    # Round to nine places first, so floating-point summation error cannot change how an exact half is rounded.
    mean = F.round(F.round(avg("npl_ratio_pct"), 9), 2)
    return (
        regulatory.groupBy("rag_status")
        .agg(mean.alias("avg_npl_ratio"), count("*").alias("institution_count"))
        .orderBy(desc_nulls_last("avg_npl_ratio"))
    )


def red_bank_summary(regulatory: DataFrame) -> DataFrame:
    """Return the count and mean NPL ratio of Red filings. The count excludes those with a null `cert_number`."""
    return query_metrics(
        regulatory,
        ["institution_count", "average_npl_ratio"],
        filter_name="high_risk_institutions",
    )


def top_institutions(
    regulatory: DataFrame, k: int = 10, per: Sequence[str] = ("report_date",)
) -> DataFrame:
    """Return the top `k` filings by total assets in each `per` group, or overall if `per` is empty."""
    order_by = [
        desc_nulls_last("total_assets_k"),
        "cert_number",
        "total_deposits_k",
        "rag_status",
    ]
    for name in per:
        regulatory = regulatory.filter(isnotnull(name))
    return top_per_group(regulatory, per, order_by, k).select(
        *per,
        "rank_no",
        "cert_number",
        rounded_ratio("total_assets_k", lit(1_000_000), 2).alias(
            "total_assets_billions"
        ),
        "total_deposits_k",
        "rag_status",
    )


def loss_making_share(regulatory: DataFrame) -> DataFrame:
    """Return the count and percentage of filings with negative net income."""
    loss_count = count_if(col("net_income_k") < 0)
    loss_pct = rounded_percent(loss_count, count("*"), 2)
    return regulatory.agg(
        loss_count.alias("loss_making_institutions"), loss_pct.alias("pct_of_total")
    )


def low_capital_institutions(
    regulatory: DataFrame, threshold_pct: float = 10
) -> DataFrame:
    """Return the filings whose Tier 1 capital ratio is below `threshold_pct`."""
    return regulatory.filter(col("tier1_capital_ratio") < threshold_pct).select(
        "report_date",
        "cert_number",
        "institution_name",
        "tier1_capital_ratio",
        "total_assets_k",
        "rag_status",
    )


def loss_makers_by_region(regulatory: DataFrame) -> DataFrame:
    """Return the state with the most distinct loss-making banks for each report date."""
    ranked_states = state_losses(regulatory.filter(col("net_income_k") < 0))
    return ranked_states.filter(col("rank_no") == 1).drop("institutions", "rank_no")


def state_losses(regulatory: DataFrame) -> DataFrame:
    """Rank states by their number of distinct loss-making banks per report date, breaking ties by state name."""
    if STATE not in regulatory.columns:
        raise MissingInputError("The filings were loaded without their states")
    keys = ["report_date", STATE, "cert_number"]
    banks = (
        regulatory.dropna(subset=keys)
        .groupBy(*keys)
        .agg(bool_or(col("net_income_k") < 0).alias("has_loss"))
    )
    states = banks.groupBy("report_date", STATE).agg(
        count("*").alias("institutions"),
        count_if("has_loss").alias("loss_making_institutions"),
    )
    rank_window = Window.partitionBy("report_date").orderBy(
        desc("loss_making_institutions"), STATE
    )
    return states.withColumn("rank_no", row_number().over(rank_window))


def rag_migration(regulatory: DataFrame) -> DataFrame:
    """Count banks per RAG status transition between consecutive calendar quarters, where both quarters have filings.

    A bank's quarter-end status is the worst among its filings, or Absent if it has none.
    """
    report_date = col("report_date")
    quarter_of_year = bands.map_values(
        report_date % 10_000, {end: i for i, end in enumerate(QUARTER_ENDS)}
    )
    quarter = 4 * floor(report_date / 10_000) + quarter_of_year
    severity = bands.map_values(
        "rag_status", {status: i for i, status in enumerate(bands.RAG_STATUSES)}
    )
    dated_filings = regulatory.filter(report_date.between(10**7, 10**8 - 1))
    quarterly_filings = dated_filings.select(
        "cert_number", quarter.alias("quarter"), severity.alias("severity")
    ).dropna()

    def get_worst_status(quarters_ago: int) -> Column:
        worst_severity = F.min(when(col("age") == quarters_ago, col("severity")))
        return bands.map_values(
            worst_severity, dict(enumerate(bands.RAG_STATUSES)), ABSENT
        )

    # Explode each filing into its own quarter and the next to avoid a self-join.
    transitions = (
        quarterly_filings.withColumn("age", explode(lit([0, 1])))
        .groupBy("cert_number", (col("quarter") + col("age")).alias("compared"))
        .agg(
            get_worst_status(1).alias("from_status"),
            get_worst_status(0).alias("to_status"),
        )
        .groupBy("compared", "from_status", "to_status")
        .agg(count("*").alias("institutions"))
    )
    has_filings = (
        bool_or(col(status_col) != ABSENT).over(Window.partitionBy("compared"))
        for status_col in transitions.columns[1:3]
    )
    from_status_total = F.sum("institutions").over(
        Window.partitionBy("compared", "from_status")
    )
    end_month = make_date(
        floor(col("compared") / 4), col("compared") % 4 * 3 + 3, lit(1)
    )
    share_pct = 100.0 * col("institutions") / from_status_total
    with_shares = transitions.withColumns(
        {"has_both": least(*has_filings), "share_pct": share_pct}
    )
    return with_shares.filter("has_both").select(
        last_day(end_month).alias("report_date"), *transitions.columns[1:], "share_pct"
    )


def _metric_aggregates(names: Sequence[str] = tuple(METRICS)) -> list[Column]:
    return [METRICS[name]().alias(name) for name in names]
