"""Staging layer: clean, cast and rename raw transaction and call columns for analysis."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit

from tallyhouse.functions.calendar import transaction_time
from tallyhouse.functions.cleaning import (
    MISSING_NUMBER,
    MISSING_TEXT,
    clean_text,
    finite,
    whole_digits,
    replace_nan_with_null,
)
from tallyhouse.operators.ranking import with_row_number

# Call columns to select, mapped from raw name to staged name.
CALL_COLUMNS = {
    "age": "customer_age",
    "job": "job_category",
    "marital": "marital_status",
    "education": "education_level",
    "contact": "contact_channel",
    "month": "contact_month",
    "day_of_week": "contact_day",
    "duration": "call_duration_seconds",
    "campaign": "num_contacts_this_campaign",
    "pdays": "days_since_prev_contact",
    "previous": "num_prev_contacts",
    "poutcome": "prev_campaign_outcome",
    "emp_var_rate": "emp_var_rate",
    "cons_price_idx": "consumer_price_idx",
    "cons_conf_idx": "consumer_conf_idx",
    "euribor3m": "euribor_3m_rate",
    "nr_employed": "num_employed",
}


def stg_transactions(raw: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Keep transactions with an id, a fraud label and a finite positive amount, and fill missing values.

    Rows are not deduplicated. Columns in `carry` are passed through. Supports streaming DataFrames.
    """
    amount = col("transactionamt")
    valid_transactions = raw.filter(
        isnotnull("transactionid")
        & isnotnull("isfraud")
        & (amount > 0)
        & (amount < math.inf)
    )
    columns = {
        "transaction_id": col("transactionid"),
        "transaction_dt_seconds": col("transactiondt"),
        "transaction_ts": transaction_time("transactiondt"),
        "transaction_amt": amount,
        "product_code": _fill_missing_text("productcd"),
        "card_network": _fill_missing_text("card4"),
        "card_type": _fill_missing_text("card6"),
        "billing_zip": whole_digits("addr1"),
        "billing_country_code": whole_digits("addr2"),
        "purchaser_email_domain": col("p_emaildomain"),
        "recipient_email_domain": col("r_emaildomain"),
        "c1_recipient_count": _fill_missing_number("c1", 0),
        "c6_addr_count": _fill_missing_number("c6", 0),
        "c13_count": _fill_missing_number("c13", 0),
        "d1_days_since_last": _fill_missing_number("d1", MISSING_NUMBER),
        "d15_days_feature": _fill_missing_number("d15", MISSING_NUMBER),
        "v258_vesta": _fill_missing_number("v258", 0),
        "v201_vesta": _fill_missing_number("v201", 0),
        "is_fraud": col("isfraud"),
    }
    return valid_transactions.select(
        *(column.alias(name) for name, column in columns.items()), *carry
    )


def clean_calls(raw: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Keep calls with an outcome, trim and lowercase string columns, and encode the outcome as `subscribed`.

    Equivalent to `stg_campaigns` without the surrogate key. It avoids a sort, so aggregations use it as their input.
    """
    dtypes = dict(raw.dtypes)
    renamed_columns = (
        (clean_text(raw_name) if dtypes[raw_name] == "string" else col(raw_name)).alias(
            staged_name
        )
        for raw_name, staged_name in CALL_COLUMNS.items()
    )
    subscribed = (clean_text("y") == "yes").cast("bigint").alias("subscribed")
    return _filter_calls_with_outcome(raw).select(*carry, *renamed_columns, subscribed)


def stg_campaigns(raw: DataFrame) -> DataFrame:
    """Clean calls and add a gapless surrogate key, `campaign_contact_id`.

    Calls have no natural key, so ids are assigned by sorting on raw age, raw job and then all other raw columns except
    `file_id`. This makes them deterministic regardless of input order.
    """
    leading_columns = ["age", "job"]
    sort_columns = [
        *leading_columns,
        *(name for name in raw.columns if name not in (*leading_columns, "file_id")),
    ]
    calls_with_id = with_row_number(
        _filter_calls_with_outcome(raw), sort_columns, "campaign_contact_id"
    )
    return clean_calls(calls_with_id, carry=["campaign_contact_id"])


def _filter_calls_with_outcome(raw: DataFrame) -> DataFrame:
    return replace_nan_with_null(raw.filter(isnotnull("y")))


def _fill_missing_text(col_name: str) -> Column:
    return coalesce(col_name, lit(MISSING_TEXT))


def _fill_missing_number(col_name: str, fill_value: int) -> Column:
    return coalesce(finite(col_name), lit(float(fill_value)))
