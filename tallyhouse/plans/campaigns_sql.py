"""DuckDB reference queries for `plans.campaigns`."""

from tallyhouse.plans.common_sql import (
    CALLS_WITHOUT_NAN,
    finite,
    mean,
    pct,
    ratio,
    count_where,
    total,
)


def _normalize_text(expr: str) -> str:
    return rf"lower(regexp_replace({expr}, '^[\s\v\x{{85}}\p{{Z}}]+|[\s\v\x{{85}}\p{{Z}}]+$', '', 'g'))"


def _age_segment(age: str) -> str:
    """Build a CASE expression that buckets `age` into five segments."""
    return f"""CASE WHEN {age} < 25 THEN 'Youth (<25)' WHEN {age} < 35 THEN 'Young Adult (25-34)'
        WHEN {age} < 50 THEN 'Middle-Aged (35-49)' WHEN {age} < 65 THEN 'Senior (50-64)' ELSE 'Retired (65+)' END"""


_SUBSCRIBED_COUNT = count_where("y = 'yes'")
_WEIGHTED_RESPONSE_RATE = pct("sum(total_subscribed)", "sum(total_contacts)")

STG_CAMPAIGNS = f"""
SELECT row_number() OVER (ORDER BY age NULLS FIRST, job NULLS FIRST, marital NULLS FIRST, education NULLS FIRST,
        in_default NULLS FIRST, housing NULLS FIRST, loan NULLS FIRST, contact NULLS FIRST, month NULLS FIRST,
        day_of_week NULLS FIRST, duration NULLS FIRST, campaign NULLS FIRST, pdays NULLS FIRST, previous NULLS FIRST,
        poutcome NULLS FIRST, emp_var_rate NULLS FIRST, cons_price_idx NULLS FIRST, cons_conf_idx NULLS FIRST,
        euribor3m NULLS FIRST, nr_employed NULLS FIRST, y) AS campaign_contact_id,
    age AS customer_age, {_normalize_text("job")} AS job_category, {_normalize_text("marital")} AS marital_status,
    {_normalize_text("education")} AS education_level, {_normalize_text("contact")} AS contact_channel,
    {_normalize_text("month")} AS contact_month, {_normalize_text("day_of_week")} AS contact_day, duration AS call_duration_seconds,
    campaign AS num_contacts_this_campaign, pdays AS days_since_prev_contact, previous AS num_prev_contacts,
    {_normalize_text("poutcome")} AS prev_campaign_outcome, emp_var_rate, cons_price_idx AS consumer_price_idx,
    cons_conf_idx AS consumer_conf_idx, euribor3m AS euribor_3m_rate, nr_employed AS num_employed,
    CAST({_normalize_text("y")} = 'yes' AS BIGINT) AS subscribed
FROM ({CALLS_WITHOUT_NAN}) WHERE y IS NOT NULL
"""

CAMPAIGN_RESPONSE = f"""
SELECT contact_channel, contact_month, contact_day, {_age_segment("customer_age")} AS age_segment, job_category,
    marital_status, education_level, prev_campaign_outcome, count(*) AS total_contacts,
    {total("subscribed")} AS total_subscribed, {ratio("100 * sum(subscribed)", "count(*)", 4)} AS response_rate_pct,
    {mean("call_duration_seconds", 0)} AS avg_call_duration_s, {mean("num_contacts_this_campaign", 2)} AS avg_contacts,
    {mean(finite("euribor_3m_rate"), 4)} AS avg_euribor_rate, {mean(finite("consumer_price_idx"), 4)} AS avg_cpi
FROM ({STG_CAMPAIGNS}) GROUP BY ALL
"""

MART_CAMPAIGN_PERFORMANCE = f"""
SELECT * EXCLUDE (contact_day, marital_status, education_level),
    CASE WHEN response_rate_pct >= 20 THEN 'High Performer' WHEN response_rate_pct >= 10 THEN 'Average'
        ELSE 'Underperforming' END AS performance_tier
FROM ({CAMPAIGN_RESPONSE})
"""

CAMPAIGN_KPIS = f"""
WITH mart AS ({MART_CAMPAIGN_PERFORMANCE})
SELECT dimension, dimension_value, {total("total_contacts")} AS total_contacts,
    {total("total_subscribed")} AS total_subscribed, {_WEIGHTED_RESPONSE_RATE} AS response_rate_pct
FROM mart UNPIVOT INCLUDE NULLS (dimension_value FOR dimension IN (
    contact_channel, contact_month, age_segment, job_category, performance_tier))
GROUP BY dimension, dimension_value
UNION ALL
SELECT 'total', NULL, coalesce({total("total_contacts")}, 0), coalesce({total("total_subscribed")}, 0),
    coalesce({_WEIGHTED_RESPONSE_RATE}, 0)
FROM mart
"""

RESPONSE_BY_AGE = f"""
SELECT *, CAST(row_number() OVER (ORDER BY weighted_pct DESC, age_segment) AS INTEGER) AS rank_no
FROM (
    SELECT age_segment, {total("total_contacts")} AS total_contacts, {total("total_subscribed")} AS total_subscribed,
        {_WEIGHTED_RESPONSE_RATE} AS weighted_pct, avg(response_rate_pct) AS unweighted_pct
    FROM ({CAMPAIGN_RESPONSE}) GROUP BY age_segment)
"""

CHANNEL_GAP = f"""
WITH rates AS (
    SELECT contact_channel, {_WEIGHTED_RESPONSE_RATE} AS weighted, avg(response_rate_pct) AS plain
    FROM ({CAMPAIGN_RESPONSE}) GROUP BY contact_channel),
sides AS (
    SELECT (SELECT rates FROM rates WHERE contact_channel = 'cellular') AS mobile,
        (SELECT rates FROM rates WHERE contact_channel = 'telephone') AS landline)
SELECT mobile.weighted AS cellular_pct, landline.weighted AS telephone_pct,
    mobile.weighted - landline.weighted AS weighted_gap_points, mobile.plain - landline.plain AS unweighted_gap_points
FROM sides
"""

CHANNEL_SUMMARY = f"""
SELECT contact AS channel, count(*) AS contacts, {ratio(f"100 * {_SUBSCRIBED_COUNT}", "count(*)", 2)} AS response_rate_pct,
    avg(duration) AS avg_call_duration_s
FROM campaigns GROUP BY contact
"""

RESPONSE_BY_AGE_CHANNEL = f"""
SELECT {_age_segment("age")} AS age_segment, contact AS contact_channel, count(*) AS total_contacts,
    {_SUBSCRIBED_COUNT} AS total_subscribed, {ratio(f"100 * {_SUBSCRIBED_COUNT}", "count(*)", 2)} AS response_rate_pct,
    {mean("duration", 0)} AS avg_call_duration_s
FROM campaigns GROUP BY ALL HAVING total_contacts >= 50 ORDER BY response_rate_pct DESC
"""
