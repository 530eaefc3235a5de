"""The bank's data quality rules: two raw data suites, column tests on the models, and pre-load checks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    try_divide,
    when,
)

from tallyhouse.functions import bands
from tallyhouse.functions.exact import percent
from tallyhouse.operators.campaigns import count_raw_subscriptions
from tallyhouse.operators.expectations import (
    Rule,
    evaluate,
    expect_between,
    expect_column,
    expect_in_set,
    expect_mean_between,
    expect_not_null,
    expect_unique,
    expect_distinct_ratio_between,
)

# Accepted values for the raw categorical columns.
TRANSACTION_CATEGORIES = {
    "productcd": ("W", "C", "R", "H", "S"),
    "card4": ("visa", "mastercard", "amex", "discover"),
    "card6": ("credit", "debit"),
}
CALL_CATEGORIES = {"y": ("yes", "no"), "contact": ("cellular", "telephone")}

TRANSACTION_RULES = (
    expect_column("transactionid"),
    expect_not_null("transactionid"),
    expect_unique("transactionid"),
    expect_not_null("transactionamt"),
    expect_between("transactionamt", 0.01, 50_000),
    expect_not_null("isfraud"),
    expect_in_set("isfraud", (0, 1)),
    expect_mean_between("isfraud", 0.01, 0.08),
    expect_in_set("productcd", TRANSACTION_CATEGORIES["productcd"], mostly=0.95),
)

CALL_RULES = (
    expect_not_null("y"),
    expect_in_set("y", CALL_CATEGORIES["y"]),
    expect_distinct_ratio_between("y", 0, 1),
    expect_not_null("contact"),
    expect_in_set("contact", CALL_CATEGORIES["contact"]),
    expect_not_null("age"),
    expect_between("age", 17, 100),
    expect_not_null("job"),
)


def _build_column_tests(
    not_null: Sequence[str], unique: Sequence[str] = (), **accepted: Sequence[str]
) -> list[Rule]:
    return [
        *map(expect_not_null, not_null),
        *map(expect_unique, unique),
        *(
            expect_in_set(column, values, name="accepted_values")
            for column, values in accepted.items()
        ),
    ]


MODEL_TESTS: Mapping[str, Sequence[Rule]] = {
    "card_transactions": _build_column_tests(
        ["transactionid", "transactionamt", "isfraud"], unique=["transactionid"]
    ),
    "campaigns": _build_column_tests(["y"]),
    "stg_transactions": _build_column_tests(
        [
            "transaction_id",
            "transaction_amt",
            "is_fraud",
            "transaction_ts",
            "card_network",
        ],
        unique=["transaction_id"],
    ),
    "stg_campaigns": _build_column_tests(
        ["campaign_contact_id", "subscribed", "contact_channel"],
        unique=["campaign_contact_id"],
        contact_channel=CALL_CATEGORIES["contact"],
    ),
    "customer_risk_profile": _build_column_tests(
        ["billing_zip", "risk_band"], risk_band=bands.RISK_BANDS
    ),
    "mart_campaign_performance": _build_column_tests(
        ["contact_channel", "response_rate_pct", "performance_tier"],
        performance_tier=(*bands.TIER_MINIMUMS, bands.LOWEST_TIER),
    ),
    "mart_customer_360": _build_column_tests(
        ["billing_zip", "campaign_eligibility"],
        campaign_eligibility=(bands.SUPPRESS, bands.REVIEW, bands.ELIGIBLE),
    ),
    "mart_fraud_dashboard": _build_column_tests(["txn_date", "risk_band"]),
}

# Expected range of the overall fraud rate, in percent. A rate outside it most likely means the fraud mart is wrong.
PLAUSIBLE_FRAUD_RATE_PCT = (1, 6)

# All ages in a call file must be in this range for the file to be loaded.
VALID_AGE_RANGE = (0, 120)


def run_transactions_suite(raw: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Validate raw transactions against the nine transaction rules, optionally per group."""
    return evaluate(raw, TRANSACTION_RULES, by)


def run_campaigns_suite(raw: DataFrame) -> DataFrame:
    """Validate raw calls against the eight call rules."""
    return evaluate(raw, CALL_RULES)


def run_all_suites(transactions: DataFrame, calls: DataFrame) -> DataFrame:
    """Run both suites and union their reports, labeled by `suite`."""
    return _union_with_label(
        {
            "transactions": run_transactions_suite(transactions),
            "campaigns": run_campaigns_suite(calls),
        },
        "suite",
    )


def quality_summary(reports: DataFrame) -> DataFrame:
    """Count passed and failed rules per `suite`, with an "all" row for the total."""
    failed = ~col("success")
    failed_rule = when(failed, concat_ws(".", "column_name", "rule"))
    return (
        reports.withColumn("suite", explode(array("suite", lit("all"))))
        .groupBy("suite")
        .agg(
            count("*").alias("total"),
            count_if("success").alias("passed"),
            count_if(failed).alias("failed"),
            bool_and("success").alias("success"),
            array_join(sort_array(collect_list(failed_rule)), ",").alias(
                "failed_rules"
            ),
        )
    )


def model_tests(models: Mapping[str, DataFrame]) -> DataFrame:
    """Run the declared column tests on the raw tables and built models, keyed by name."""
    reports = _union_with_label(
        {name: evaluate(models[name], rules) for name, rules in MODEL_TESTS.items()},
        "model",
    )
    return reports.select(
        "model",
        "column_name",
        col("rule").alias("test_name"),
        col("unexpected_count").alias("failures"),
        "success",
    )


def mart_plausibility(fraud_mart: DataFrame, campaign_mart: DataFrame) -> DataFrame:
    """Check that the overall fraud rate is in the expected range and that the marts' rates are between 0 and 100."""
    fraud_rules = [
        expect_mean_between(
            "fraud_rate_pct", *PLAUSIBLE_FRAUD_RATE_PCT, weight="total_transactions"
        ),
        expect_between("fraud_rate_pct", 0, 100),
    ]
    reports = {
        "mart_fraud_dashboard": evaluate(fraud_mart, fraud_rules),
        "mart_campaign_performance": evaluate(
            campaign_mart, [expect_between("response_rate_pct", 0, 100)]
        ),
    }
    return _union_with_label(reports, "model")


def publication_checks(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Run the four checks required to publish the marts (keyed by name), returning `observed_value` and `success`.

    The overall fraud rate must be in the expected range, and an empty mart fails. The other checks count invalid rows.
    """
    fraud_rate = try_divide(100.0 * F.sum("fraud_count"), F.sum("total_transactions"))

    def build_check(
        name: str, observed: Column, min_value: float = 0, max_value: float = 0
    ) -> Column:
        success = coalesce(observed.between(min_value, max_value), lit(False)).alias(
            "success"
        )
        return struct(
            lit(name).alias("check_name"),
            observed.cast("double").alias("observed_value"),
            success,
        )

    checks_by_mart = {
        "mart_fraud_dashboard": [
            build_check("overall_fraud_rate", fraud_rate, *PLAUSIBLE_FRAUD_RATE_PCT),
            build_check(
                "fraud_rate_range", count_if(~col("fraud_rate_pct").between(0, 100))
            ),
        ],
        "mart_campaign_performance": [
            build_check(
                "response_rate_range",
                count_if(~col("response_rate_pct").between(0, 100)),
            )
        ],
        "mart_customer_360": [
            build_check(
                "risk_band_values",
                count("*") - count_if(col("risk_band").isin(*bands.RISK_BANDS)),
            )
        ],
    }
    reports = {
        name: marts[name].agg(array(*checks).alias("checks"))
        for name, checks in checks_by_mart.items()
    }
    return _union_with_label(
        {name: report.select(inline("checks")) for name, report in reports.items()},
        "mart",
    )


def preload_checks(calls: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Validate raw calls before loading, optionally per group. Unlike in the suites, nulls count as invalid."""
    row_count = count("*")
    invalid_outcomes = row_count - count_if(col("y").isin(*CALL_CATEGORIES["y"]))
    invalid_ages = row_count - count_if(col("age").between(*VALID_AGE_RANGE))
    return calls.groupBy(*by).agg(
        row_count.alias("row_count"),
        invalid_outcomes.alias("bad_outcome_rows"),
        invalid_ages.alias("bad_age_rows"),
        (invalid_outcomes + invalid_ages == 0).alias("passed"),
        percent(count_raw_subscriptions(), row_count).alias("subscription_rate_pct"),
    )


def unexpected_values(
    df: DataFrame, accepted: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return the values outside each column's accepted set, including null, with their row counts."""
    violation_exprs = (
        when(
            isnull(column) | ~col(column).isin(*values),
            struct(lit(column).alias("column_name"), col(column).alias("value")),
        )
        for column, values in accepted.items()
    )
    violations = df.select(inline(array(*violation_exprs))).filter(
        isnotnull("column_name")
    )
    return violations.groupBy("column_name", "value").agg(count("*").alias("row_count"))


def unexpected_categories(transactions: DataFrame, calls: DataFrame) -> DataFrame:
    """Return the unexpected values in all categorical columns of both raw tables."""
    tables = {
        "card_transactions": unexpected_values(transactions, TRANSACTION_CATEGORIES),
        "campaigns": unexpected_values(calls, CALL_CATEGORIES),
    }
    return _union_with_label(tables, "table_name")


def _union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    return reduce(
        DataFrame.unionByName,
        (df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()),
    )
