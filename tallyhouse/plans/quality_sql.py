"""DuckDB SQL equivalents of the exact (non-approximate) queries in `plans.quality`."""

from tallyhouse.plans import campaigns_sql, dashboard_sql, risk_sql
from tallyhouse.plans.common_sql import (
    TRANSACTIONS_WITHOUT_NAN,
    pct,
    ratio,
    count_where,
    total,
)

_UNION = "\nUNION ALL\n"


def _rule_sql(
    rule: str,
    column: str,
    fail_condition: str = "false",
    observed: str = "NULL",
    success: str = "",
) -> str:
    return f"""'{rule}' AS rule, '{column}' AS column_name, count(*) AS element_count,
        {count_where(fail_condition)} AS unexpected_count, CAST({observed} AS DOUBLE) AS observed_value,
        ifnull({success or "unexpected_count = 0"}, false) AS success"""


def transaction_rules(group_col: str = "") -> str:
    """Build SQL that evaluates the nine transaction rules, for the whole table or grouped by `group_col`."""
    rules = [
        _rule_sql("exists", "transactionid"),
        _rule_sql("not_null", "transactionid", "transactionid IS NULL"),
        _rule_sql("unique", "transactionid", "copies > 1"),
        _rule_sql("not_null", "transactionamt", "transactionamt IS NULL"),
        _rule_sql(
            "between", "transactionamt", "transactionamt NOT BETWEEN 0.01 AND 50000"
        ),
        _rule_sql("not_null", "isfraud", "isfraud IS NULL"),
        _rule_sql("in_set", "isfraud", "isfraud NOT IN (0, 1)"),
        _rule_sql(
            "mean_between",
            "isfraud",
            observed="avg(isfraud)",
            success="observed_value BETWEEN 0.01 AND 0.08",
        ),
        _rule_sql(
            "in_set",
            "productcd",
            "productcd NOT IN ('W', 'C', 'R', 'H', 'S')",
            success="20 * unexpected_count <= count(productcd)",
        ),
    ]
    key_prefix, group_by_clause = (
        (f"{group_col}, ", f"GROUP BY {group_col}") if group_col else ("", "")
    )
    return f"""
    WITH judged AS (
        SELECT *, count(transactionid) OVER (PARTITION BY {key_prefix}transactionid) AS copies
        FROM ({TRANSACTIONS_WITHOUT_NAN}))
    {_UNION.join(f"SELECT {key_prefix}{rule} FROM judged {group_by_clause}" for rule in rules)}"""


TRANSACTIONS_SUITE = transaction_rules()

CAMPAIGNS_SUITE = _UNION.join(
    f"SELECT {rule} FROM campaigns"
    for rule in [
        *(
            _rule_sql("not_null", column, f"{column} IS NULL")
            for column in ("y", "contact", "age", "job")
        ),
        _rule_sql("in_set", "y", "y NOT IN ('yes', 'no')"),
        _rule_sql("in_set", "contact", "contact NOT IN ('cellular', 'telephone')"),
        _rule_sql("between", "age", "age NOT BETWEEN 17 AND 100"),
        _rule_sql(
            "unique_share",
            "y",
            observed="count(DISTINCT y) / NULLIF(count(y), 0)",
            success="observed_value BETWEEN 0 AND 1",
        ),
    ]
)

QUALITY_GATE = f"""
SELECT ifnull(name, 'all') AS suite, count(*) AS total, {count_where("success")} AS passed,
    {count_where("NOT success")} AS failed, bool_and(success) AS success,
    ifnull(string_agg(column_name || '.' || rule, ',' ORDER BY column_name || '.' || rule) FILTER (NOT success), '')
        AS failed_rules
FROM (SELECT 'transactions' AS name, * FROM ({TRANSACTIONS_SUITE})
    UNION ALL SELECT 'campaigns', * FROM ({CAMPAIGNS_SUITE}))
GROUP BY ROLLUP (name)
"""

_MODEL_CTES = f"""
WITH stg_transactions AS ({risk_sql.STG_TRANSACTIONS}), stg_campaigns AS ({campaigns_sql.STG_CAMPAIGNS}),
customer_risk_profile AS ({risk_sql.CUSTOMER_RISK_PROFILE}), campaign_response AS ({campaigns_sql.CAMPAIGN_RESPONSE}),
mart_fraud_dashboard AS ({dashboard_sql.MART_FRAUD_DASHBOARD}), mart_customer_360 AS ({risk_sql.MART_CUSTOMER_360}),
mart_campaign_performance AS ({campaigns_sql.MART_CAMPAIGN_PERFORMANCE})
"""

_NOT_NULL_COLUMNS = {
    "card_transactions": "transactionid transactionamt isfraud",
    "campaigns": "y",
    "stg_transactions": "transaction_id transaction_amt is_fraud transaction_ts card_network",
    "stg_campaigns": "campaign_contact_id subscribed contact_channel",
    "customer_risk_profile": "billing_zip risk_band",
    "mart_campaign_performance": "contact_channel response_rate_pct performance_tier",
    "mart_customer_360": "billing_zip campaign_eligibility",
    "mart_fraud_dashboard": "txn_date risk_band",
}
_UNIQUE_COLUMNS = {
    "card_transactions": "transactionid",
    "stg_transactions": "transaction_id",
    "stg_campaigns": "campaign_contact_id",
}
_ACCEPTED_VALUES = [
    ("stg_campaigns", "contact_channel", "'cellular', 'telephone'"),
    ("customer_risk_profile", "risk_band", "'Critical', 'High', 'Medium', 'Low'"),
    (
        "mart_campaign_performance",
        "performance_tier",
        "'High Performer', 'Average', 'Underperforming'",
    ),
    (
        "mart_customer_360",
        "campaign_eligibility",
        "'Suppress — High Risk', 'Review Before Contact', 'Campaign Eligible'",
    ),
]


def _model_test_sql(
    model: str, column: str, test_name: str, fail_condition: str
) -> str:
    return f"""SELECT '{model}' AS model, '{column}' AS column_name, '{test_name}' AS test_name, count(*) AS failures,
        count(*) = 0 AS success FROM {model} WHERE {fail_condition}"""


MODEL_TESTS = _MODEL_CTES + _UNION.join(
    [
        *(
            _model_test_sql(
                model,
                column,
                "not_null",
                f"{column} IS NULL OR typeof({column}) || {column} = 'DOUBLEnan'",
            )
            for model, columns in _NOT_NULL_COLUMNS.items()
            for column in columns.split()
        ),
        *(
            _model_test_sql(
                model,
                column,
                "unique",
                f"{column} IN (SELECT {column} FROM {model} GROUP BY 1 HAVING count(*) > 1)",
            )
            for model, column in _UNIQUE_COLUMNS.items()
        ),
        *(
            _model_test_sql(
                model, column, "accepted_values", f"{column} NOT IN ({values})"
            )
            for model, column, values in _ACCEPTED_VALUES
        ),
    ]
)

_WEIGHTED_RATE = "sum(fraud_rate_pct * total_transactions) / sum(total_transactions)"

MART_PLAUSIBILITY = _MODEL_CTES + _UNION.join(
    f"SELECT '{model}' AS model, {rule} FROM {model}"
    for model, rule in [
        (
            "mart_fraud_dashboard",
            _rule_sql(
                "mean_between",
                "fraud_rate_pct",
                observed=_WEIGHTED_RATE,
                success="observed_value BETWEEN 1 AND 6",
            ),
        ),
        (
            "mart_fraud_dashboard",
            _rule_sql(
                "between", "fraud_rate_pct", "fraud_rate_pct NOT BETWEEN 0 AND 100"
            ),
        ),
        (
            "mart_campaign_performance",
            _rule_sql(
                "between",
                "response_rate_pct",
                "response_rate_pct NOT BETWEEN 0 AND 100",
            ),
        ),
    ]
)

PUBLISH_MARTS = _MODEL_CTES + _UNION.join(
    f"""SELECT '{model}' AS model, '{materialization}' AS materialized, count(*) AS row_count,
        ifnull({total(source_rows_expr)}, 0) AS source_rows FROM {model}"""
    for model, materialization, source_rows_expr in [
        ("stg_transactions", "view", "1"),
        ("stg_campaigns", "view", "1"),
        ("customer_risk_profile", "view", "total_transactions"),
        ("campaign_response", "view", "total_contacts"),
        ("mart_fraud_dashboard", "table", "total_transactions"),
        ("mart_campaign_performance", "table", "total_contacts"),
        ("mart_customer_360", "table", "total_transactions"),
    ]
)

PRELOAD_CHECKS = f"""
SELECT count(*) AS row_count, {count_where("y IS NULL OR y NOT IN ('yes', 'no')")} AS bad_outcome_rows,
    {count_where("age IS NULL OR age NOT BETWEEN 0 AND 120")} AS bad_age_rows,
    bad_outcome_rows + bad_age_rows = 0 AS passed, {pct(count_where("y = 'yes'"), "count(*)")} AS subscription_rate_pct
FROM campaigns
"""

UNEXPECTED_VALUES = _UNION.join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS value, count(*) AS row_count
    FROM {table} WHERE {column} IS NULL OR {column} NOT IN ({allowed_values}) GROUP BY {column}"""
    for table, column, allowed_values in [
        ("campaigns", "y", "'yes', 'no'"),
        ("campaigns", "contact", "'cellular', 'telephone'"),
        ("card_transactions", "productcd", "'W', 'C', 'R', 'H', 'S'"),
        ("card_transactions", "card4", "'visa', 'mastercard', 'amex', 'discover'"),
        ("card_transactions", "card6", "'credit', 'debit'"),
    ]
)

VERIFY_RAW_LOAD = f"""
SELECT 'campaign_rows' AS check_name, 'all' AS item, CAST(count(*) AS DOUBLE) AS value FROM campaigns
UNION ALL SELECT 'transaction_rows', 'all', count(*) FROM card_transactions
UNION ALL SELECT 'fraud_rate_pct', 'all', {ratio("100 * sum(isfraud)", "count(isfraud)", 2)} FROM card_transactions
UNION ALL (SELECT 'top_products', productcd, count(*) FROM card_transactions
    GROUP BY productcd ORDER BY count(*) DESC, productcd NULLS FIRST LIMIT 5)
UNION ALL SELECT 'outcome_counts', y, count(*) FROM campaigns GROUP BY y
"""
