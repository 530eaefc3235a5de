"""DuckDB reference SQL for the exact results of `plans.trends`."""

from tallyhouse.plans.common_sql import sum_money, ratio, total
from tallyhouse.plans.risk_sql import STG_TRANSACTIONS

_TRANSACTIONS_WITH_DATE = (
    f"(SELECT *, CAST(transaction_ts AS DATE) AS txn_date FROM ({STG_TRANSACTIONS}))"
)

ROLLING_FRAUD_RATE = f"""
WITH days AS (
    SELECT txn_date, card_network, count(*) AS txns, sum(is_fraud) AS frauds,
        rank() OVER (PARTITION BY card_network ORDER BY txn_date) AS day_no
    FROM {_TRANSACTIONS_WITH_DATE} WHERE txn_date IS NOT NULL GROUP BY txn_date, card_network)
SELECT today.txn_date, today.card_network, {total("frame.txns")} AS rolling_30d_txns,
    {total("frame.frauds")} AS rolling_30d_frauds,
    {ratio("100 * sum(frame.frauds)", "sum(frame.txns)", 4)} AS rolling_30d_fraud_rate_pct,
    row_number() OVER (ORDER BY today.txn_date DESC, today.card_network) <= 100 AS in_latest_100
FROM days today JOIN days frame
    ON frame.card_network = today.card_network AND today.day_no - frame.day_no BETWEEN 0 AND 29
GROUP BY today.txn_date, today.card_network
"""

MOM_VOLUME = f"""
WITH months AS (
    SELECT strftime(txn_date, '%Y-%m') AS month_key, card_network, count(*) AS total_txns,
        {sum_money("transaction_amt")} AS total_volume, {total("is_fraud")} AS fraud_count
    FROM {_TRANSACTIONS_WITH_DATE} WHERE txn_date IS NOT NULL GROUP BY ALL)
SELECT now.*, was.total_volume AS prev_month_volume,
    {ratio("100 * round(100 * (now.total_volume - was.total_volume))", "round(100 * was.total_volume)", 2)}
        AS mom_volume_change_pct
FROM months now ASOF LEFT JOIN months was ON now.card_network = was.card_network AND now.month_key > was.month_key
ORDER BY now.card_network, now.month_key
"""

RFM_MEASURES = f"""
SELECT billing_zip AS customer_proxy, DATE '2019-12-01' - max(txn_date) AS recency_days, count(*) AS frequency,
    {sum_money("transaction_amt")} AS monetary
FROM {_TRANSACTIONS_WITH_DATE} WHERE billing_zip IS NOT NULL GROUP BY billing_zip
"""

RFM_SEGMENTS = f"""
SELECT customer_proxy, r AS r_score, f AS f_score, m AS m_score, r + f + m AS rfm_total,
    CASE WHEN least(r, f) >= 4 THEN 'Champions' WHEN least(r, f) >= 3 THEN 'Loyal Customers'
        WHEN r >= 4 THEN 'Recent Customers' WHEN f >= 4 THEN 'Potential Loyalists'
        WHEN greatest(r, f) <= 2 THEN 'At Risk' ELSE 'Needs Attention' END AS rfm_segment,
    row_number() OVER (ORDER BY r + f + m DESC, customer_proxy) <= 200 AS in_top_200
FROM (
    SELECT customer_proxy, CAST(ntile(5) OVER (ORDER BY recency_days DESC NULLS LAST, customer_proxy) AS INTEGER) AS r,
        CAST(ntile(5) OVER (ORDER BY frequency, customer_proxy) AS INTEGER) AS f,
        CAST(ntile(5) OVER (ORDER BY monetary, customer_proxy) AS INTEGER) AS m
    FROM ({RFM_MEASURES}))
"""
