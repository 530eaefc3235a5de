"""Tests for cleaning raw transactions and campaign calls."""

from datetime import datetime

from tallyhouse.operators import staging
from tests.support import INF, NAN, raw, rows


def test_invalid_transactions_are_dropped_and_duplicates_are_kept(spark):
    invalid_rows = [{"transactionid": None}, {"isfraud": None}]
    invalid_rows += [
        {"transactionamt": amount} for amount in (0.0, -1.0, None, NAN, INF)
    ]
    transactions_df = raw(
        spark,
        "card_transactions",
        [*invalid_rows, {"transactionid": 99}, {"transactionid": 99}],
    )
    assert rows(staging.stg_transactions(transactions_df), "transaction_id") == [
        (99,),
        (99,),
    ]


def test_missing_values_are_filled_and_text_is_unchanged(spark):
    transactions_df = raw(
        spark,
        "card_transactions",
        [{"card4": None, "productcd": " w", "c1": NAN, "d15": -INF}],
    )
    row = staging.stg_transactions(transactions_df).first()
    assert row.transaction_ts == datetime(2017, 12, 1)
    assert (row.billing_zip, row.billing_country_code) == ("315", None)
    assert (row.card_network, row.product_code) == ("unknown", " w")
    assert (row.c1_recipient_count, row.d1_days_since_last, row.d15_days_feature) == (
        0,
        -999,
        -999,
    )


def test_clean_calls_drops_null_outcomes_and_marks_only_yes_as_subscribed(spark):
    calls_df = raw(
        spark,
        "campaigns",
        [{"age": age, "y": y} for age, y in enumerate([" YES\t", "maybe", "", None])],
    )
    assert rows(staging.clean_calls(calls_df), "customer_age", "subscribed") == [
        (0, 1),
        (1, 0),
        (2, 0),
    ]


def test_call_ids_are_ordered_by_raw_values_regardless_of_input_order(spark):
    overrides = [{"age": None}, {"job": " zoo"}, {"job": "Bar"}, {"euribor3m": NAN}] + [
        {"euribor3m": 1.0}
    ] * 2
    expected = [
        (1, None, "admin.", None),
        (2, 40, "zoo", None),
        (3, 40, "bar", None),
        (4, 40, "admin.", None),
        (5, 40, "admin.", 1.0),
        (6, 40, "admin.", 1.0),
    ]
    for input_rows in (overrides, overrides[::-1]):
        staged_df = staging.stg_campaigns(raw(spark, "campaigns", input_rows))
        assert (
            rows(
                staged_df,
                "campaign_contact_id",
                "customer_age",
                "job_category",
                "euribor_3m_rate",
            )
            == expected
        )
