"""Tests for loan quality, capital ratios and named regulatory metrics."""

from tallyhouse.operators import regulatory
from tests.support import NAN, raw, rows


def table(spark, overrides):
    return regulatory.regulatory_table(raw(spark, "bank_filings", overrides))


def test_rag_status_boundaries_and_invalid_loan_values(spark):
    loans = [
        ("2", "100"),
        (" 5 ", "100"),
        ("6", "100"),
        ("1", "0"),
        ("x", "100"),
        ("NaN", "100"),
        ("1", "12,400"),
    ]
    filings = table(
        spark,
        [
            {"nperfv": nonperforming, "lnlsnet": net_loans}
            for nonperforming, net_loans in loans
        ],
    )
    statuses = [status for _, status in rows(filings, "cert_number", "rag_status")]
    assert statuses == [
        "Green",
        "Amber",
        "Red",
        "Unknown",
        "Unknown",
        "Unknown",
        "Unknown",
    ]
    expected = [
        ("Red", 6.0, 1),
        ("Amber", 5.0, 1),
        ("Green", 2.0, 1),
        ("Unknown", None, 4),
    ]
    assert regulatory.npl_by_rag(filings).collect() == expected


def test_queries_metrics_by_dimension_with_filter(spark):
    filings = table(
        spark,
        [
            {"tier1rbc": 12.0},
            {"tier1rbc": NAN, "cert": None},
            {"tier1rbc": 8.0, "nperfv": "9"},
        ],
    )
    metrics = ["institution_count", "average_tier1_capital_ratio", "total_assets_sum"]
    assert rows(
        regulatory.query_metrics(
            filings, metrics, ["report_date"], "green_institutions"
        )
    ) == [(20260331, 1, 12.0, 2000)]
    assert rows(regulatory.red_bank_summary(filings)) == [(1, 9.0)]
    assert rows(regulatory.low_capital_institutions(filings), "cert_number") == [(3,)]


def test_ranks_top_institutions_by_assets_per_date_or_overall(spark):
    filings = table(
        spark,
        [{"asset": None}, {"asset": 1_005_000}, {"asset": 2_000_000, "repdte": None}],
    )
    columns = ("rank_no", "cert_number", "total_assets_billions")
    assert rows(regulatory.top_institutions(filings), *columns) == [
        (1, 2, 1.01),
        (2, 1, None),
    ]
    assert rows(regulatory.top_institutions(filings, k=1, per=()), *columns) == [
        (1, 3, 2.0)
    ]


def test_loss_makers_by_region_deduplicates_filings_and_breaks_ties_by_name(spark):
    overrides = [{"cert": 1, "stname": "B", "netinc": -1}] * 2 + [
        {"stname": "A", "netinc": -1},
        {"netinc": None},
    ]
    filings = regulatory.regulatory_table(
        raw(spark, "bank_filings", overrides), with_state=True
    )
    assert rows(regulatory.loss_makers_by_region(filings)) == [(20260331, "A", 1)]
    assert rows(regulatory.loss_making_share(table(spark, overrides))) == [(3, 75.0)]


def test_empty_filings_return_null_share_and_no_metric_rows(spark):
    assert rows(regulatory.loss_making_share(table(spark, []))) == [(0, None)]
    assert rows(regulatory.regulatory_metrics(table(spark, []))) == []


def test_state_ranking_includes_states_without_losses_and_counts_distinct_banks(spark):
    banks = [
        (1, "B", -1),
        (1, "B", -2),
        (1, "B", 5),
        (2, "B", None),
        (3, "A", 0),
        (4, "a", 1),
        (None, "C", -1),
    ]
    overrides = [
        {"cert": cert, "stname": state, "netinc": income}
        for cert, state, income in banks
    ]
    ranked_df = regulatory.state_losses(
        regulatory.regulatory_table(
            raw(spark, "bank_filings", overrides), with_state=True
        )
    )
    assert rows(ranked_df.drop("report_date")) == [
        ("A", 1, 0, 2),
        ("B", 2, 1, 1),
        ("a", 1, 0, 3),
    ]


def test_rag_migration_uses_worst_status_and_only_consecutive_quarters(spark):
    filings = [
        (1, 20241231, "1"),
        (2, 20241231, "1"),
        (1, 20250331, "1"),
        (1, 20250331, "9"),
        (3, 20250331, "n/a"),
    ]
    filings += [(1, 20250930, "1"), (2, 20250330, "1"), (None, 20250630, "1")]
    overrides = [
        {"cert": cert, "repdte": day, "nperfv": nonperforming}
        for cert, day, nonperforming in filings
    ]
    transitions = regulatory.rag_migration(
        regulatory.regulatory_table(raw(spark, "bank_filings", overrides))
    )
    assert [(str(day), *transition) for day, *transition in rows(transitions)] == [
        ("2025-03-31", "Absent", "Unknown", 1, 100.0),
        ("2025-03-31", "Green", "Absent", 1, 50.0),
        ("2025-03-31", "Green", "Red", 1, 50.0),
    ]
