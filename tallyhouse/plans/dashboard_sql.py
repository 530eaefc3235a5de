"""DuckDB reference queries for `plans.dashboard`."""

from tallyhouse.plans.common_sql import mean, sum_money, pct, total
from tallyhouse.plans.regulatory_sql import MART_REGULATORY_SUMMARY
from tallyhouse.plans.risk_sql import (
    FRAUD_COUNTS,
    MART_CUSTOMER_360,
    TRANSACTIONS_WITH_RISK,
)

_COUNTS = f"{total('total_transactions')} AS total_transactions, {total('fraud_count')} AS fraud_count"
_FRAUD_RATE = pct("sum(fraud_count)", "sum(total_transactions)")

MART_FRAUD_DASHBOARD = f"""
SELECT txn_date, product_code, card_network, card_type, risk_band, {FRAUD_COUNTS},
    {sum_money("transaction_amt")} AS total_volume, {mean("transaction_amt", 2)} AS avg_transaction_amt
FROM ({TRANSACTIONS_WITH_RISK}) GROUP BY ALL
"""

_MART_WITH_MONTH_KEY = f"(SELECT *, strftime(txn_date, '%Y-%m') AS month_key FROM ({MART_FRAUD_DASHBOARD}))"

_MONTHLY_TOTALS = f"""
SELECT month_key, date_trunc('month', txn_date) AS first_day, {_FRAUD_RATE} AS rate, {sum_money("total_volume")} AS volume
FROM {_MART_WITH_MONTH_KEY} WHERE txn_date IS NOT NULL GROUP BY ALL
"""

OVERALL_FRAUD_RATE = f"""
SELECT ifnull({total("total_transactions")}, 0) AS total_transactions, ifnull({total("fraud_count")}, 0) AS fraud_count,
    {_FRAUD_RATE} AS weighted_pct, avg(fraud_rate_pct) AS unweighted_pct
FROM {_MART_WITH_MONTH_KEY}
"""

FRAUD_BY_NETWORK = f"""
SELECT card_network, {_COUNTS}, {_FRAUD_RATE} AS fraud_rate_pct,
    CAST(row_number() OVER (ORDER BY sum(fraud_count) DESC, card_network) AS INTEGER) AS rank_no
FROM {_MART_WITH_MONTH_KEY} GROUP BY card_network
"""

FRAUD_KPIS = f"""
SELECT month_key, product_code, card_network, {_COUNTS}, {_FRAUD_RATE} AS fraud_rate_pct,
    {sum_money("total_volume")} AS total_volume,
    if(20 * sum(fraud_count) > sum(total_transactions), 'Above Threshold', 'Within Limit') AS high_risk_flag
FROM {_MART_WITH_MONTH_KEY} GROUP BY month_key, product_code, card_network
"""

EXECUTIVE_OVERVIEW = f"""
SELECT CASE grouping(month_key, product_code) WHEN 1 THEN 'month' WHEN 2 THEN 'product' ELSE 'total' END AS level,
    month_key, product_code, ifnull({total("total_transactions")}, 0) AS total_transactions,
    ifnull({total("fraud_count")}, 0) AS fraud_count, ifnull({_FRAUD_RATE}, 0) AS fraud_rate_pct,
    ifnull({sum_money("total_volume")}, 0) AS total_volume
FROM {_MART_WITH_MONTH_KEY} GROUP BY GROUPING SETS ((), (month_key), (product_code))
"""

YOY_VOLUME_CHANGE = f"""
WITH months AS ({_MONTHLY_TOTALS})
SELECT now.month_key, now.volume AS total_volume, was.volume AS prior_year_volume,
    ifnull({pct("now.volume - was.volume", "was.volume")}, 0) AS yoy_volume_change_pct
FROM months now LEFT JOIN months was ON was.first_day = now.first_day - INTERVAL 1 YEAR
"""

MOM_FRAUD_RATE_CHANGE = f"""
WITH months AS ({_MONTHLY_TOTALS})
SELECT now.month_key, now.rate AS fraud_rate_pct, ifnull(was.rate, 0) AS prev_fraud_rate_pct,
    now.rate - ifnull(was.rate, 0) AS change_points
FROM months now LEFT JOIN months was ON was.first_day = now.first_day - INTERVAL 1 MONTH
"""

RISK_BAND_MIX = f"""
SELECT risk_band, {_COUNTS}, {pct("sum(total_transactions)", "sum(sum(total_transactions)) OVER ()")} AS share_pct,
    CASE risk_band WHEN 'Critical' THEN '#E24B4A' WHEN 'High' THEN '#EF9F27' WHEN 'Medium' THEN '#378ADD'
        WHEN 'Low' THEN '#1D9E75' ELSE '#888780' END AS band_color
FROM {_MART_WITH_MONTH_KEY} GROUP BY risk_band
"""

FRAUD_MATRIX = f"""
SELECT card_network, max(rate) FILTER (risk_band = 'Critical') AS critical_pct,
    max(rate) FILTER (risk_band = 'High') AS high_pct, max(rate) FILTER (risk_band = 'Medium') AS medium_pct,
    max(rate) FILTER (risk_band = 'Low') AS low_pct, max(rate) FILTER (risk_band = 'Unknown') AS unknown_pct
FROM (SELECT card_network, risk_band, {_FRAUD_RATE} AS rate FROM {_MART_WITH_MONTH_KEY} GROUP BY ALL) GROUP BY card_network
"""

CROSS_FILTER_BY_BAND = f"""
SELECT * FROM ({MART_FRAUD_DASHBOARD})
WHERE risk_band IN (SELECT risk_band FROM ({MART_CUSTOMER_360}) WHERE campaign_eligibility = 'Suppress — High Risk')
"""

FRAUD_WITH_REGULATORY = f"""
SELECT txn_date, product_code, card_network, card_type, risk_band, total_transactions, fraud_count, institution_count,
    average_npl_ratio, average_tier1_capital_ratio, red_count
FROM {_MART_WITH_MONTH_KEY} LEFT JOIN ({MART_REGULATORY_SUMMARY}) ON report_date = txn_date
"""
