"""Business thresholds and labels. Conditions are evaluated in order, and the first match wins."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, isnull, least, lit, when

from tallyhouse.functions.cleaning import as_column

# Risk bands in descending order of severity, and the fallback for rows with no matching segment.
RISK_BANDS = ("Critical", "High", "Medium", "Low")
UNKNOWN_BAND = "Unknown"

# Exclusive lower bounds of each band, by z-score, absolute fraud rate and model probability.
Z_SCORE_THRESHOLDS = {"Critical": 3, "High": 2, "Medium": 1}
FRAUD_RATE_THRESHOLDS = {"Critical": 0.10, "High": 0.05, "Medium": 0.02}
PROBABILITY_THRESHOLDS = {"Critical": 0.8, "High": 0.5, "Medium": 0.2}

# Campaign eligibility labels for a segment.
SUPPRESS = "Suppress — High Risk"
REVIEW = "Review Before Contact"
ELIGIBLE = "Campaign Eligible"
ELIGIBILITY_BY_BAND = {"Critical": SUPPRESS, "High": SUPPRESS, "Medium": REVIEW}

# Recommended action for a scored payment.
ACTION_BY_BAND = {
    "Critical": "Block transaction immediately -- contact customer",
    "High": "Request step-up authentication (OTP / biometric)",
    "Medium": "Flag for manual review within 24 hours",
    "Low": "Approve",
}

# Dashboard colours.
COLOR_BY_BAND = {
    "Critical": "#E24B4A",
    "High": "#EF9F27",
    "Medium": "#378ADD",
    "Low": "#1D9E75",
}
NEUTRAL_COLOR = "#888780"

# Age segments and their exclusive upper bounds.
YOUNG_ADULT = "Young Adult (25-34)"
AGE_UPPER_BOUNDS = {
    "Youth (<25)": 25,
    YOUNG_ADULT: 35,
    "Middle-Aged (35-49)": 50,
    "Senior (50-64)": 65,
}
OLDEST_SEGMENT = "Retired (65+)"

# Minimum response rate, in percent, for each campaign tier.
TIER_MINIMUMS = {"High Performer": 20, "Average": 10}
LOWEST_TIER = "Underperforming"

# Exclusive lower bound on a bank's non-performing loan (NPL) ratio, in percent, for each status.
NPL_THRESHOLDS = {"Red": 5, "Amber": 2}
RAG_STATUSES = ("Red", "Amber", "Green", "Unknown")

# The fraud rate, in percent, above which a dashboard group is flagged.
FRAUD_RATE_LIMIT_PCT = 5


def risk_band(z_score: Column | str) -> Column:
    """Return a segment's risk band from the z-score of its fraud rate. Null maps to Low."""
    return _label_by_threshold(z_score, Z_SCORE_THRESHOLDS, "Low")


def rate_band(fraud_rate: Column | str) -> Column:
    """Return a segment's risk band from its fraud rate, given as a fraction. Null maps to Low."""
    return _label_by_threshold(fraud_rate, FRAUD_RATE_THRESHOLDS, "Low")


def probability_band(probability: Column | str) -> Column:
    """Return a payment's risk band from its unrounded fraud probability."""
    return _label_by_threshold(probability, PROBABILITY_THRESHOLDS, "Low")


def worst_band(band: Column | str) -> Column:
    """Aggregate function: return the most severe band in the group. Unrecognized values are treated as Low."""
    severity_rank = map_values(
        band, {name: rank for rank, name in enumerate(RISK_BANDS)}, len(RISK_BANDS) - 1
    )
    return map_values(F.min(severity_rank), dict(enumerate(RISK_BANDS)))


def eligibility(band: Column | str) -> Column:
    """Return the campaign eligibility label for a segment's risk band."""
    return map_values(band, ELIGIBILITY_BY_BAND, ELIGIBLE)


def recommendation(band: Column | str) -> Column:
    """Return the recommended action for a payment's risk band."""
    return map_values(band, ACTION_BY_BAND)


def band_color(band: Column | str) -> Column:
    """Return the dashboard colour for a risk band, defaulting to grey."""
    return map_values(band, COLOR_BY_BAND, NEUTRAL_COLOR)


def age_segment(age: Column | str) -> Column:
    """Bucket an age into one of five segments. Null falls through to the oldest segment."""
    age = as_column(age)
    return _first_match(
        ((age < upper_bound, label) for label, upper_bound in AGE_UPPER_BOUNDS.items()),
        OLDEST_SEGMENT,
    )


def performance_tier(response_rate_pct: Column | str) -> Column:
    """Return an audience's performance tier from its response rate."""
    rate = as_column(response_rate_pct)
    return _first_match(
        ((rate >= minimum, label) for label, minimum in TIER_MINIMUMS.items()),
        LOWEST_TIER,
    )


def rag_status(npl_ratio_pct: Column | str) -> Column:
    """Return Red, Amber or Green based on the NPL ratio, or Unknown if it is null."""
    return when(isnull(npl_ratio_pct), "Unknown").otherwise(
        _label_by_threshold(npl_ratio_pct, NPL_THRESHOLDS, "Green")
    )


def rfm_segment(r_score: Column | str, f_score: Column | str) -> Column:
    """Return a customer's RFM segment from recency and frequency quintiles. The monetary score is not used."""
    recency = as_column(r_score)
    frequency = as_column(f_score)
    min_score = least(recency, frequency)
    max_score = greatest(recency, frequency)
    cases = [
        (min_score >= 4, "Champions"),
        (min_score >= 3, "Loyal Customers"),
        (recency >= 4, "Recent Customers"),
        (frequency >= 4, "Potential Loyalists"),
        (max_score <= 2, "At Risk"),
    ]
    return _first_match(cases, "Needs Attention")


def high_risk_flag(
    fraud_count: Column | str, transaction_count: Column | str
) -> Column:
    """Flag a group whose fraud rate exceeds the limit. Integer math keeps a rate exactly at the limit unflagged."""
    exceeds_limit = (
        as_column(fraud_count) * 100
        > as_column(transaction_count) * FRAUD_RATE_LIMIT_PCT
    )
    return when(exceeds_limit, "Above Threshold").otherwise("Within Limit")


def map_values(
    value: Column | str, mapping: Mapping[Any, Any], default: Any = None
) -> Column:
    """Look up a value in a small, static mapping."""
    value = as_column(value)
    return _first_match(
        ((value == key, label) for key, label in mapping.items()), default
    )


def _label_by_threshold(
    value: Column | str, thresholds: Mapping[str, float], default: str
) -> Column:
    value = as_column(value)
    return _first_match(
        ((value > threshold, label) for label, threshold in thresholds.items()), default
    )


def _first_match(cases: Iterable[tuple[Column, Any]], default: Any) -> Column:
    case_expr = None
    for condition, label in cases:
        case_expr = (
            when(condition, label)
            if case_expr is None
            else case_expr.when(condition, label)
        )
    return lit(default) if case_expr is None else case_expr.otherwise(default)
