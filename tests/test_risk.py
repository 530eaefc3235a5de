"""Tests for segment risk scoring, its downstream marts and campaign suppression."""

import pytest

from tallyhouse.functions.bands import ELIGIBLE, SUPPRESS
from tallyhouse.operators import risk, suppression
from tallyhouse.operators.staging import clean_calls, stg_transactions
from tests.support import raw, rows


def make_segment_rows(zip_code, n_fraud, n_non_fraud, **overrides):
    return [
        {"addr1": float(zip_code), "isfraud": label, **overrides}
        for label in [1] * n_fraud + [0] * n_non_fraud
    ]


def make_staged_transactions(spark, *segments):
    return stg_transactions(
        raw(
            spark, "card_transactions", [row for segment in segments for row in segment]
        )
    )


TEN_FRAUD_FREE_SEGMENTS = [
    row for zip_code in range(10) for row in make_segment_rows(zip_code, 0, 1)
]


@pytest.fixture(scope="module")
def customers(spark):
    """Return a customer mart where zips 0 to 9 have no fraud and zip 99 has a 100% fraud rate."""
    return risk.mart_customer_360(
        risk.customer_risk_profile(
            make_staged_transactions(
                spark, TEN_FRAUD_FREE_SEGMENTS, make_segment_rows(99, 1, 0)
            )
        )
    )


def test_outlier_segment_is_suppressed(customers):
    classifications = set(
        rows(customers, "avg_risk_z_score", "risk_band", "campaign_eligibility")
    )
    assert classifications == {
        (-0.3015, "Low", ELIGIBLE),
        (3.0151, "Critical", SUPPRESS),
    }


@pytest.mark.parametrize("zips", [0, 1, 7])
def test_z_score_is_null_when_rates_have_no_variance(spark, zips):
    profile = risk.customer_risk_profile(
        make_staged_transactions(
            spark, *(make_segment_rows(zip_code, 1, 9) for zip_code in range(zips))
        )
    )
    assert rows(profile, "risk_z_score", "risk_band") == [(None, "Low")] * zips


def test_z_score_at_threshold_stays_in_lower_band(spark):
    profile = risk.customer_risk_profile(
        make_staged_transactions(
            spark,
            make_segment_rows(1, 6, 4),
            make_segment_rows(2, 7, 3),
            make_segment_rows(3, 8, 2),
        )
    )
    assert rows(profile, "risk_z_score", "risk_band") == [
        (-1.0, "Low"),
        (0.0, "Low"),
        (1.0, "Low"),
    ]


def test_fraud_mart_keeps_unmatched_transactions_with_unknown_risk_band(spark):
    overrides = [
        {"addr1": None},
        {"card4": None},
        {"card4": "nan"},
        {"card4": "Visa", "transactiondt": None},
    ]
    transactions = make_staged_transactions(spark, overrides)
    mart = risk.mart_fraud_dashboard(transactions, risk.segment_bands(transactions))
    expected = [
        ("Visa", "Low", 1),
        ("nan", "Unknown", 1),
        ("unknown", "Unknown", 1),
        ("visa", "Unknown", 1),
    ]
    assert rows(mart, "card_network", "risk_band", "total_transactions") == expected


def test_absolute_risk_bands_require_thirty_raw_rows(spark):
    overrides = [
        *make_segment_rows(1, 4, 25),
        *make_segment_rows(2, 3, 27, transactionamt=None),
        *[{"addr1": 3.0, "isfraud": None}] * 30,
    ]
    result = risk.segment_rate_risk(raw(spark, "card_transactions", overrides))
    assert rows(
        result, "billing_zip", "total_frauds", "fraud_rate_pct", "risk_band"
    ) == [
        ("2", 3, 10.0, "High"),
        ("3", None, None, "Low"),
    ]


def test_suppression_requires_exact_key_match_and_is_idempotent(spark, customers):
    join_keys = [
        ("99", "visa"),
        ("99.0", "visa"),
        ("99", "VISA"),
        (None, "visa"),
        ("1", "visa"),
    ]
    overrides = [
        {"target_id": i, "billing_zip": key[0], "card_network": key[1]}
        for i, key in enumerate(join_keys)
    ]
    allowed_df = suppression.suppress_targets(
        raw(spark, "offer_targets", overrides), customers
    )
    assert rows(allowed_df, "target_id", "campaign_eligibility") == [
        (1, None),
        (2, None),
        (3, None),
        (4, ELIGIBLE),
    ]
    assert rows(suppression.suppress_targets(allowed_df, customers)) == rows(allowed_df)


def test_audits_deduplicate_contacts(spark, customers):
    violation = {"billing_zip": "99", "card_network": "visa", "subscribed": 1}
    overrides = [{"contact_id": 1, **violation}] * 2 + [
        {"contact_id": 2, **violation, "subscribed": None},
        {"contact_id": 3},
    ]
    contacts = raw(spark, "offer_contacts", overrides)
    audit = suppression.control_gap_audit(contacts, customers)
    assert rows(audit) == [
        ("99", "visa", None, "Critical", 3.0151, 2, 1, "RISK CONTROL GAP")
    ]
    response_by_band = suppression.response_by_risk_band(contacts, customers)
    assert rows(response_by_band) == [
        ("Critical", None, 2, 1, 50.0, 1),
        ("Unknown", None, 1, 0, 0.0, 0),
    ]


@pytest.mark.parametrize(("channel", "listed"), [("cellular", 1), ("Cellular", 0)])
def test_suppression_gap_requires_cellular_call(spark, channel, listed):
    transactions = raw(spark, "card_transactions", make_segment_rows(1, 10, 20))
    assert (
        suppression.suppression_gap(
            transactions, raw(spark, "campaigns", [{"contact": channel}])
        ).count()
        == listed
    )


def test_segments_appear_once_when_no_young_adult_was_called(spark, customers):
    joined_df = suppression.customer_channel_360(
        customers, clean_calls(raw(spark, "campaigns", [{"age": 35}]))
    )
    assert rows(joined_df, "preferred_campaign_channel") == [(None,)] * 11


def test_segment_eligibility_can_change_without_new_transactions(spark):
    new_segment_rows = [
        *make_segment_rows(50, 1, 0, batch_no=14),
        *make_segment_rows(51, 0, 1, batch_no=2),
    ]
    transactions = raw(
        spark,
        "card_transactions",
        TEN_FRAUD_FREE_SEGMENTS + make_segment_rows(99, 1, 9) + new_segment_rows,
    )
    changes = suppression.eligibility_changes(transactions)
    assert rows(changes) == [
        ("50", "visa", None, "Critical", None, SUPPRESS, 1),
        ("99", "visa", "Critical", "Low", SUPPRESS, ELIGIBLE, 0),
    ]
