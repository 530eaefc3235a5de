"""Test column expressions on boundary values against hand-computed results or exact Python arithmetic."""

import random
from datetime import date, datetime
from fractions import Fraction

import pytest

from tallyhouse.functions import bands, calendar, cleaning, exact
from tests.support import SECONDS_PER_DAY, INF, NAN, frame, rows

CASES = {
    bands.risk_band: (
        "double",
        {1.0: "Low", 2.0: "Medium", 3.0: "High", 3.00001: "Critical", None: "Low"},
    ),
    bands.rate_band: (
        "double",
        {0.02: "Low", 0.05: "Medium", 0.10: "High", 0.11: "Critical", None: "Low"},
    ),
    bands.probability_band: (
        "double",
        {0.2: "Low", 0.5: "Medium", 0.8: "High", 0.80001: "Critical"},
    ),
    bands.rag_status: (
        "double",
        {-1.0: "Green", 2.0: "Green", 5.0: "Amber", 5.01: "Red", None: "Unknown"},
    ),
    bands.performance_tier: (
        "double",
        {9.9999: "Underperforming", 10.0: "Average", 20.0: "High Performer"},
    ),
    bands.age_segment: (
        "bigint",
        {
            24: "Youth (<25)",
            25: "Young Adult (25-34)",
            35: "Middle-Aged (35-49)",
            50: "Senior (50-64)",
            65: "Retired (65+)",
            None: "Retired (65+)",
        },
    ),
    bands.eligibility: (
        "string",
        {
            "High": "Suppress — High Risk",
            "Medium": "Review Before Contact",
            None: "Campaign Eligible",
        },
    ),
    bands.band_color: (
        "string",
        {"Critical": "#E24B4A", "Unknown": "#888780", None: "#888780"},
    ),
    cleaning.finite: (
        "double",
        {1.5: 1.5, NAN: None, INF: None, -INF: None, None: None},
    ),
    cleaning.whole_digits: (
        "double",
        {
            315.0: "315",
            9008525.7: "9008525",
            -0.5: "0",
            1e20: "1" + "0" * 20,
            NAN: None,
        },
    ),
    cleaning.clean_text: (
        "string",
        {
            " YES ": "yes",
            "\tA b\xa0": "a b",
            "TÉCNICO　": "técnico",
            "É": "é",
            " \n": "",
            "": "",
            None: None,
        },
    ),
    cleaning.parse_double: (
        "string",
        {" 12.5 ": 12.5, "-.5e1": -5.0, "7.": 7.0}
        | dict.fromkeys(
            ["NaN", "Infinity", "1e999", "12,400", "1d", "0x1p3", "-", "", None]
        ),
    ),
    cleaning.parse_bigint: (
        "string",
        {" 12 ": 12, "-3": -3, "12.0": 12, "9007199254740993": 9007199254740993}
        | dict.fromkeys(["12.5", "n/a", "", "9" * 20]),
    ),
    calendar.transaction_time: (
        "bigint",
        {
            SECONDS_PER_DAY: datetime(2017, 12, 1),
            101 * SECONDS_PER_DAY + 9000: datetime(2018, 3, 11, 2, 30),
            2**62: None,
            None: None,
        },
    ),
    calendar.transaction_date: (
        "bigint",
        {
            SECONDS_PER_DAY - 1: date(2017, 11, 30),
            -1: date(2017, 11, 29),
            -(2**62): None,
        },
    ),
    calendar.filing_date: (
        "bigint",
        {20240229: date(2024, 2, 29)}
        | dict.fromkeys([20190231, 20191301, 20190100, 2024930, -2024093, None]),
    ),
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_function_returns_expected_values(spark, function):
    dtype, expected = CASES[function]
    input_df = frame(spark, f"at int, value {dtype}", enumerate(expected))
    assert rows(input_df.select("at", function("value"))) == list(
        enumerate(expected.values())
    )


def test_worst_band_orders_by_severity_not_alphabetically(spark):
    segments = frame(
        spark,
        "zip int, band string",
        [(1, "Medium"), (1, "High"), (1, "Low"), (2, "Unknown")],
    )
    assert rows(segments.groupBy("zip").agg(bands.worst_band("band"))) == [
        (1, "High"),
        (2, "Low"),
    ]


def test_rfm_segment_uses_first_matching_rule(spark):
    expected = [
        (1, 4, "Potential Loyalists"),
        (2, 2, "At Risk"),
        (3, 2, "Needs Attention"),
        (3, 5, "Loyal Customers"),
        (4, 4, "Champions"),
        (5, 2, "Recent Customers"),
    ]
    scores = frame(spark, "r int, f int, name string", expected)
    assert rows(scores.select("r", "f", bands.rfm_segment("r", "f"))) == expected


def _round_half_away_from_zero(value: Fraction, scale: int) -> float:
    magnitude = int(abs(value) * 10**scale + Fraction(1, 2))
    return (magnitude if value > 0 else -magnitude) / 10**scale


def test_sums_and_means_match_exact_arithmetic(spark):
    rng = random.Random(1)
    groups = [
        [1.005],
        [-1.005],
        [0.1, 0.2, 0.005],
        [100.0049999, 0.0000001],
        [2.6749999999999],
        [1e12 + 0.005, 3e9],
    ]
    groups += [
        [rng.randint(-99_999, 999_999) / 1000 for _ in range(rng.randint(1, 4))]
        for _ in range(400)
    ]
    amounts = frame(
        spark,
        "group int, amount double",
        [(i, x) for i, group in enumerate(groups) for x in group],
    )

    result = amounts.groupBy("group").agg(
        exact.rounded_sum("amount"), exact.rounded_mean("amount", 2)
    )

    totals = [sum(Fraction(repr(x)) for x in group) for group in groups]
    assert rows(result) == [
        (
            i,
            _round_half_away_from_zero(t, 2),
            _round_half_away_from_zero(t / len(groups[i]), 2),
        )
        for i, t in enumerate(totals)
    ]


def test_sums_and_means_handle_extreme_and_null_amounts(spark):
    amounts = frame(
        spark, "group int, amount double", [(1, 1e300), (1, 5.0), (2, None)]
    )
    result = amounts.groupBy("group").agg(
        exact.rounded_sum("amount"), exact.rounded_mean("amount", 2)
    )
    assert rows(result) == [(1, 1e300, 5e299), (2, 0.0, None)]


def test_percentages_round_half_away_from_zero(spark):
    pairs = frame(
        spark,
        "part bigint, whole bigint",
        [(-1, 800), (1, 0), (1, 800), (2, 3), (10**12, 3 * 10**12)],
    )
    percentages = pairs.select(exact.rounded_percent("part", "whole", 2))
    assert rows(percentages) == [(None,), (-0.13,), (0.13,), (33.33,), (66.67,)]

    volumes = frame(
        spark,
        "before double, after double",
        [(8.0, 7.99), (8.0, 8.01), (0.0, 5.0), (1e30, 2e30)],
    )
    percent_changes = volumes.select(exact.rounded_change_percent("before", "after", 2))
    assert rows(percent_changes) == [(None,), (-0.13,), (0.13,), (100.0,)]
