"""Tests for dashboard measures, trends and RFM scores, covering date gaps, ties and empty tables."""

import math
from collections import defaultdict

import pytest

from tallyhouse.operators import campaigns, dashboard, rfm, risk, trends
from tallyhouse.operators.staging import clean_calls, stg_transactions
from tallyhouse.plans import trends as trend_plans
from tallyhouse.plans import trends_sql
from tests.support import SECONDS_PER_DAY, assert_matches_sql, get_data_dir, raw, rows

JANUARY = 40 * SECONDS_PER_DAY
MARCH = 100 * SECONDS_PER_DAY
NEXT_JANUARY = 405 * SECONDS_PER_DAY


def make_staged_transactions(spark, overrides):
    return stg_transactions(raw(spark, "card_transactions", overrides))


def make_fraud_mart(spark, overrides):
    transactions = make_staged_transactions(spark, overrides)
    return risk.mart_fraud_dashboard(transactions, risk.segment_bands(transactions))


def make_campaign_mart(spark, overrides):
    calls = clean_calls(raw(spark, "campaigns", overrides))
    return campaigns.mart_campaign_performance(campaigns.campaign_response(calls))


def test_small_group_inflates_only_unweighted_rate(spark):
    mart = make_fraud_mart(spark, [{"isfraud": 1, "productcd": "C"}] + [{}] * 99)
    assert rows(dashboard.overall_fraud_rate(mart)) == [(100, 1, 1.0, 50.0)]


def test_fraud_rate_of_exactly_five_percent_is_within_limit(spark):
    overrides = (
        [{"isfraud": 1}]
        + [{}] * 19
        + [{"isfraud": 1, "productcd": "C"}]
        + [{"productcd": "C"}] * 18
    )
    kpis = dashboard.fraud_kpis(make_fraud_mart(spark, overrides), by=["product_code"])
    assert rows(kpis, "product_code", "high_risk_flag") == [
        ("C", "Above Threshold"),
        ("W", "Within Limit"),
    ]


def test_empty_marts_still_return_total_rows(spark):
    mart = make_fraud_mart(spark, [])
    assert rows(dashboard.overall_fraud_rate(mart)) == [(0, 0, None, None)]
    assert rows(dashboard.executive_overview(mart)) == [
        ("total", None, None, 0, 0, 0.0, 0.0)
    ]
    assert rows(dashboard.risk_band_mix(mart)) == []
    assert rows(campaigns.campaign_kpis(make_campaign_mart(spark, []))) == [
        ("total", None, 0, 0, 0.0)
    ]


def test_fraud_matrix_returns_zero_for_no_fraud_and_null_for_no_transactions(spark):
    assert rows(dashboard.fraud_matrix(make_fraud_mart(spark, [{}]))) == [
        ("visa", None, None, None, 0.0, None)
    ]


def test_calendar_comparisons_respect_date_gaps_while_network_trends_skip_them(spark):
    overrides = [
        {"transactiondt": JANUARY, "isfraud": 1},
        {"transactiondt": MARCH, "transactionamt": 15.0},
        {"transactiondt": NEXT_JANUARY, "transactionamt": 30.0},
        {"transactiondt": None},
    ]
    mart = make_fraud_mart(spark, overrides)
    january, march, _ = rows(dashboard.mom_fraud_rate_change(mart))
    assert (january, march) == (
        ("2018-01", 100.0, 0.0, 100.0),
        ("2018-03", 0.0, 0.0, 0.0),
    )
    assert rows(dashboard.yoy_volume_change(mart))[1:] == [
        ("2018-03", 15.0, None, 0.0),
        ("2019-01", 30.0, 10.0, 200.0),
    ]
    mom_changes = (
        trends.mom_volume(make_staged_transactions(spark, overrides))
        .select("month_key", "mom_volume_change_pct")
        .collect()
    )
    assert mom_changes == [("2018-01", None), ("2018-03", 50.0), ("2019-01", 100.0)]


def test_rolling_window_counts_only_days_with_transactions(spark):
    transactions = make_staged_transactions(
        spark,
        [
            {"transactiondt": 2 * day * SECONDS_PER_DAY, "isfraud": int(day == 0)}
            for day in range(31)
        ],
    )
    *_, thirtieth_row, last_row = rows(
        trends.rolling_fraud_rate(transactions, listed=1)
    )
    assert (thirtieth_row[2:], last_row[2:]) == (
        (30, 1, 3.3333, False),
        (30, 0, 0.0, True),
    )


@pytest.mark.parametrize(
    "expected", [[], [1], [1, 2, 3], [1, 1, 2, 2, 3, 4, 5]], ids=len
)
def test_tied_zip_codes_fill_lowest_quintiles_first(spark, expected):
    transactions = make_staged_transactions(
        spark, [{"addr1": float(zip_code)} for zip_code in range(len(expected))]
    )
    assert [row[1:4] for row in rows(rfm.rfm_segments(transactions))] == [
        (score,) * 3 for score in expected
    ]


def test_zip_code_with_null_dates_sorts_last_in_recency(spark):
    overrides = [
        {"addr1": 1.0, "transactiondt": None},
        {"addr1": 2.0, "transactiondt": MARCH},
        {"addr1": 3.0},
    ]
    transactions = make_staged_transactions(spark, overrides)
    assert rows(rfm.rfm_segments(transactions), "customer_proxy", "r_score") == [
        ("1", 3),
        ("2", 2),
        ("3", 1),
    ]


def test_approximate_quintiles_are_within_tolerance_and_equal_for_ties(spark):
    data_dir = get_data_dir("sf0.1")
    scored_df = trend_plans.rfm_segments_approx(spark, data_dir)
    assert_matches_sql(
        scored_df.select(scored_df.columns[:4]), trends_sql.RFM_MEASURES, data_dir
    )

    rfm_rows = scored_df.collect()
    rank_tolerance = 0.001 * len(rfm_rows) + 1
    sort_keys = {
        "r_score": lambda row: (
            math.inf if row.recency_days is None else -row.recency_days
        ),
        "f_score": lambda row: row.frequency,
        "m_score": lambda row: row.monetary,
    }
    for score_col, sort_key in sort_keys.items():
        scores_by_value = defaultdict(dict)
        for rank, row in enumerate(sorted(rfm_rows, key=sort_key), 1):
            scores_by_value[sort_key(row)][rank] = row[score_col]
        for scores in scores_by_value.values():
            [score] = set(scores.values())
            min_score, max_score = (
                math.ceil(5 * bound / len(rfm_rows))
                for bound in (
                    min(scores) - rank_tolerance,
                    max(scores) + rank_tolerance,
                )
            )
            assert min_score <= score <= max_score


def test_campaign_mart_keeps_identical_rows_from_different_groups(spark):
    first_row, second_row = rows(
        make_campaign_mart(spark, [{"marital": "single"}, {"marital": "married"}])
    )
    assert first_row == second_row


def test_channel_without_calls_has_null_rate_and_gap(spark):
    assert rows(
        campaigns.channel_gap(make_campaign_mart(spark, [{"y": "yes"}, {}]))
    ) == [(50.0, None, None, None)]


def test_age_channel_groups_require_fifty_raw_calls_and_sort_by_descending_rate(spark):
    overrides = (
        [{"y": None}] * 50
        + [{"contact": None, "y": "yes"}] * 50
        + [{"contact": "telephone"}] * 49
    )
    ranked_df = campaigns.response_by_age_channel(raw(spark, "campaigns", overrides))
    assert ranked_df.select("contact_channel", "response_rate_pct").collect() == [
        (None, 100.0),
        ("cellular", 0.0),
    ]
