"""DuckDB SQL equivalents of the queries in `plans.risk`."""

from tallyhouse.plans.campaigns_sql import CHANNEL_SUMMARY, STG_CAMPAIGNS
from tallyhouse.plans.common_sql import (
    finite,
    mean,
    sum_money,
    pct,
    ratio,
    count_where,
    total,
    without_nan,
)


def _as_integer_string(expr: str) -> str:
    return f"CAST(CAST(trunc({finite(expr)}) AS HUGEINT) AS VARCHAR)"


def _stg_transactions_sql(source: str) -> str:
    return f"""
    SELECT transactionid AS transaction_id, transactiondt AS transaction_dt_seconds,
        TIMESTAMP '2017-11-30' + to_seconds(transactiondt) AS transaction_ts, transactionamt AS transaction_amt,
        ifnull(productcd, 'unknown') AS product_code, ifnull(card4, 'unknown') AS card_network,
        ifnull(card6, 'unknown') AS card_type, {_as_integer_string("addr1")} AS billing_zip,
        {_as_integer_string("addr2")} AS billing_country_code, p_emaildomain AS purchaser_email_domain,
        r_emaildomain AS recipient_email_domain, ifnull({finite("c1")}, 0) AS c1_recipient_count,
        ifnull({finite("c6")}, 0) AS c6_addr_count, ifnull({finite("c13")}, 0) AS c13_count,
        ifnull({finite("d1")}, -999) AS d1_days_since_last, ifnull({finite("d15")}, -999) AS d15_days_feature,
        ifnull({finite("v258")}, 0) AS v258_vesta, ifnull({finite("v201")}, 0) AS v201_vesta, isfraud AS is_fraud
    FROM {source} WHERE transactionid IS NOT NULL AND isfraud IS NOT NULL AND {finite("transactionamt")} > 0"""


FRAUD_COUNTS = f"""count(*) AS total_transactions, {total("is_fraud")} AS fraud_count,
    {ratio("100 * sum(is_fraud)", "count(*)", 4)} AS fraud_rate_pct"""


def _risk_profile_sql(source: str) -> str:
    return f"""
    WITH segments AS (
        SELECT billing_zip, card_network, {FRAUD_COUNTS}, {sum_money("transaction_amt")} AS total_amt,
            {mean("transaction_amt", 2)} AS avg_amt, avg(is_fraud) AS rate
        FROM ({_stg_transactions_sql(source)}) WHERE billing_zip IS NOT NULL AND card_network NOT IN ('unknown', 'nan') GROUP BY ALL),
    standardized AS (
        SELECT *, CASE WHEN min(rate) OVER () < max(rate) OVER ()
            THEN (rate - avg(rate) OVER ()) / stddev_samp(rate) OVER () END AS z
        FROM segments)
    SELECT * EXCLUDE (rate, z), round(z, 4) + 0 AS risk_z_score,
        CASE WHEN z > 3 THEN 'Critical' WHEN z > 2 THEN 'High' WHEN z > 1 THEN 'Medium' ELSE 'Low' END AS risk_band
    FROM standardized"""


_ELIGIBILITY = """CASE WHEN risk_band IN ('Critical', 'High') THEN 'Suppress — High Risk'
    WHEN risk_band = 'Medium' THEN 'Review Before Contact' ELSE 'Campaign Eligible' END AS campaign_eligibility"""

_EARLIER_DELIVERIES = "(FROM card_transactions WHERE batch_no <= (SELECT max(batch_no) - 13 FROM card_transactions))"

STG_TRANSACTIONS = _stg_transactions_sql("card_transactions")

CUSTOMER_RISK_PROFILE = _risk_profile_sql("card_transactions")

MART_CUSTOMER_360 = f"""
SELECT billing_zip, card_network, risk_z_score AS avg_risk_z_score, fraud_count AS total_fraud_events,
    total_transactions, total_amt AS total_transaction_value, risk_band, {_ELIGIBILITY}
FROM ({CUSTOMER_RISK_PROFILE})
"""

ZIP_ELIGIBILITY = f"""
SELECT *, {_ELIGIBILITY}
FROM (
    SELECT billing_zip, count(*) AS segment_count, {mean("risk_z_score", 4)} AS avg_risk_z_score,
        {total("fraud_count")} AS total_fraud_events, {total("total_transactions")} AS total_transactions,
        {sum_money("total_amt")} AS total_transaction_value,
        arg_min(risk_band, list_position(['Critical', 'High', 'Medium', 'Low'], risk_band)) AS risk_band
    FROM ({CUSTOMER_RISK_PROFILE}) GROUP BY billing_zip)
"""

TRANSACTIONS_WITH_RISK = f"""
SELECT transaction_id, CAST(transaction_ts AS DATE) AS txn_date, product_code, card_network, card_type,
    transaction_amt, is_fraud, ifnull(risk_band, 'Unknown') AS risk_band
FROM ({STG_TRANSACTIONS}) LEFT JOIN ({CUSTOMER_RISK_PROFILE}) USING (billing_zip, card_network)
"""

SEGMENT_RATE_RISK = f"""
SELECT *, {ratio("100 * total_frauds", "total_transactions", 4)} AS fraud_rate_pct,
    CASE WHEN 100 * total_frauds > 10 * total_transactions THEN 'Critical'
        WHEN 100 * total_frauds > 5 * total_transactions THEN 'High'
        WHEN 100 * total_frauds > 2 * total_transactions THEN 'Medium' ELSE 'Low' END AS risk_band
FROM (
    SELECT {_as_integer_string("addr1")} AS billing_zip, card4 AS card_network, count(*) AS total_transactions,
        {total("isfraud")} AS total_frauds
    FROM card_transactions WHERE isfinite(addr1) GROUP BY ALL)
WHERE total_transactions >= 30
"""

ELIGIBILITY_CHANGES = f"""
SELECT billing_zip, card_network, was.risk_band AS old_risk_band, now.risk_band AS new_risk_band,
    was.campaign_eligibility AS old_eligibility, now.campaign_eligibility AS new_eligibility,
    now.total_transactions - ifnull(was.total_transactions, 0) AS added_transactions
FROM ({MART_CUSTOMER_360}) now
LEFT JOIN (SELECT *, {_ELIGIBILITY} FROM ({_risk_profile_sql(_EARLIER_DELIVERIES)})) was USING (billing_zip, card_network)
WHERE now.campaign_eligibility <> ifnull(was.campaign_eligibility, 'Campaign Eligible')
"""

ELIGIBILITY_COUNTS = f"""
SELECT campaign_eligibility, count(*) AS segment_count, {total("total_transactions")} AS total_transactions,
    {total("total_fraud_events")} AS total_fraud_events, {sum_money("total_transaction_value")} AS total_transaction_value
FROM ({MART_CUSTOMER_360}) GROUP BY campaign_eligibility
"""

CRITICAL_SEGMENTS = f"""
SELECT CAST(row_number() OVER (ORDER BY total_fraud_events DESC, billing_zip, card_network) AS INTEGER) AS rank_no,
    billing_zip, card_network, total_fraud_events
FROM ({MART_CUSTOMER_360}) WHERE risk_band = 'Critical' QUALIFY rank_no <= 10
"""

TOP_FRAUD_ZIPS = f"""
SELECT CAST(row_number() OVER (ORDER BY total_fraud_events DESC, billing_zip) AS INTEGER) AS rank_no,
    billing_zip, total_fraud_events, total_transactions
FROM ({ZIP_ELIGIBILITY}) QUALIFY rank_no <= 10
"""

SUPPRESS_TARGETS = f"""
SELECT offer_targets.*, campaign_eligibility
FROM offer_targets LEFT JOIN ({MART_CUSTOMER_360}) USING (billing_zip, card_network)
WHERE risk_band IS NULL OR risk_band IN ('Medium', 'Low')
"""

CONTROL_GAP_AUDIT = f"""
SELECT billing_zip, card_network, contact_channel, risk_band, avg_risk_z_score, count(*) AS contacts,
    {count_where("subscribed = 1")} AS subscribers, 'RISK CONTROL GAP' AS flag
FROM (SELECT DISTINCT * FROM offer_contacts) JOIN ({MART_CUSTOMER_360}) USING (billing_zip, card_network)
WHERE risk_band IN ('Critical', 'High') GROUP BY ALL ORDER BY avg_risk_z_score DESC
"""

RESPONSE_BY_RISK_BAND = f"""
SELECT ifnull(risk_band, 'Unknown') AS risk_band, contact_channel, count(*) AS contacts,
    {count_where("subscribed = 1")} AS subscribers, {pct(count_where("subscribed = 1"), "count(*)")} AS response_rate_pct,
    count(DISTINCT (billing_zip, card_network)) FILTER (WHERE mart.risk_band IS NOT NULL) AS segments_contacted
FROM (SELECT DISTINCT * FROM offer_contacts) LEFT JOIN ({MART_CUSTOMER_360}) mart USING (billing_zip, card_network)
GROUP BY 1, 2
"""

SUPPRESSION_GAP = f"""
SELECT billing_zip, card_network, fraud_rate_pct, risk_band, total_transactions, total_frauds,
    'cellular' AS best_campaign_channel,
    (SELECT response_rate_pct FROM ({CHANNEL_SUMMARY}) WHERE channel = 'cellular') AS channel_response_rate,
    'SHOULD HAVE BEEN SUPPRESSED' AS suppression_flag
FROM ({SEGMENT_RATE_RISK})
WHERE risk_band IN ('Critical', 'High') AND EXISTS (FROM campaigns WHERE contact = 'cellular')
ORDER BY fraud_rate_pct DESC, billing_zip, card_network NULLS FIRST LIMIT 50
"""

CUSTOMER_CHANNEL_360 = f"""
SELECT billing_zip, card_network, avg_risk_z_score, risk_band AS max_risk_band, total_fraud_events, total_transactions,
    total_transaction_value, campaign_eligibility, 'young_adult' AS age_segment,
    unnest((SELECT ifnull(list(DISTINCT contact_channel), [NULL]) FROM ({STG_CAMPAIGNS})
        WHERE customer_age BETWEEN 25 AND 34)) AS preferred_campaign_channel
FROM ({MART_CUSTOMER_360})
"""

FRAUD_BY_DEVICE = f"""
SELECT transactionid IS NOT NULL AS has_identity, ifnull(devicetype, 'unknown') AS device_type,
    ifnull(id_31, 'unknown') AS browser, count(*) AS total_transactions, {total("is_fraud")} AS fraud_count,
    {pct("sum(is_fraud)", "count(*)")} AS fraud_rate_pct
FROM ({STG_TRANSACTIONS}) LEFT JOIN (
    FROM ({without_nan("txn_identity", ["id_01", "id_02"])})
    QUALIFY row_number() OVER (PARTITION BY transactionid ORDER BY id_01, id_02, id_12, id_31, devicetype) = 1
) ON transactionid = transaction_id
GROUP BY ALL
"""

ANSWER_MART_QUESTION = f"""
SELECT billing_zip, card_network, campaign_eligibility, total_transactions,
    {pct("total_fraud_events", "total_transactions")} AS fraud_rate_pct, {pct("frauds", "n")} AS network_fraud_rate_pct
FROM ({MART_CUSTOMER_360})
JOIN (SELECT card_network, sum(is_fraud) AS frauds, count(*) AS n FROM ({STG_TRANSACTIONS}) GROUP BY ALL)
    USING (card_network)
WHERE total_fraud_events * n > frauds * total_transactions
"""

SUPPRESSION_BACKTEST = f"""
WITH staged AS ({STG_TRANSACTIONS.replace("SELECT", "SELECT batch_no,", 1)}),
rates AS (
    SELECT due AS batch_no, billing_zip, card_network, avg(is_fraud) AS rate
    FROM staged JOIN (SELECT DISTINCT batch_no AS due FROM staged) ON batch_no < due
    WHERE billing_zip IS NOT NULL AND card_network NOT IN ('unknown', 'nan') GROUP BY ALL),
banded AS (
    SELECT *, CASE WHEN min(rate) OVER list < max(rate) OVER list
            THEN round((rate - avg(rate) OVER list) / stddev_samp(rate) OVER list, 11) END AS z,
        CASE WHEN z > 2 THEN 'High' WHEN z > 1 THEN 'Medium' END AS risk_band, {_ELIGIBILITY}
    FROM rates WINDOW list AS (PARTITION BY batch_no)),
lists AS (SELECT *, count(*) OVER (PARTITION BY batch_no, campaign_eligibility) AS listed FROM banded)
SELECT batch_no, ifnull(campaign_eligibility, 'Unknown') AS campaign_eligibility, ifnull(listed, 0) AS listed_segments,
    count(*) AS total_transactions, {total("is_fraud")} AS fraud_count,
    {pct("sum(is_fraud)", "count(*)")} AS fraud_rate_pct
FROM staged LEFT JOIN lists USING (batch_no, billing_zip, card_network) GROUP BY ALL
"""
