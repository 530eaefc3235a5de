"""DuckDB SQL equivalents of the queries in `plans.regulatory`."""

from tallyhouse.plans.common_sql import finite, ratio, count_where, total


def parse_number(expr: str) -> str:
    """Build a SQL expression that parses a string as a finite double, yielding null if it is invalid."""
    is_number = (
        rf"regexp_full_match(trim({expr}), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
    )
    return f"CASE WHEN {is_number} THEN {finite(f'TRY_CAST({expr} AS DOUBLE)')} END"


def regulatory_rows(filings_table: str) -> str:
    """Build SQL that derives the regulatory table from a table of raw filings."""
    return f"""
    SELECT repdte AS report_date, cert AS cert_number, instname AS institution_name, asset AS total_assets_k,
        dep AS total_deposits_k, netinc AS net_income_k, intinc AS interest_income_k, nonii AS noninterest_income_k,
        {parse_number("CAST(lnlsnet AS VARCHAR)")} AS net_loans_k, {parse_number("CAST(nperfv AS VARCHAR)")} AS noncurrent_loans_k,
        CASE WHEN NOT isnan(tier1rbc) THEN tier1rbc END AS tier1_capital_ratio,
        noncurrent_loans_k / NULLIF(net_loans_k, 0) * 100 AS npl_ratio_pct,
        CASE WHEN npl_ratio_pct > 5 THEN 'Red' WHEN npl_ratio_pct > 2 THEN 'Amber'
            WHEN npl_ratio_pct IS NOT NULL THEN 'Green' ELSE 'Unknown' END AS rag_status
    FROM {filings_table}"""


METRICS = f"""count(cert_number) AS institution_count, avg(npl_ratio_pct) AS average_npl_ratio,
    avg(tier1_capital_ratio) AS average_tier1_capital_ratio, {total("total_assets_k")} AS total_assets_sum,
    {total("total_deposits_k")} AS total_deposits_sum"""

_FILINGS = regulatory_rows("bank_filings")

_CALENDAR_DATE = """CASE WHEN report_date BETWEEN 10000000 AND 99999999
    THEN CAST(try_strptime(CAST(report_date AS VARCHAR), '%Y%m%d') AS DATE) END"""

STG_REGULATORY = f"""
SELECT {_CALENDAR_DATE} AS report_date, CAST(cert_number AS VARCHAR) AS cert_number, institution_name,
    CAST(total_assets_k AS DOUBLE) AS total_assets_k, CAST(total_deposits_k AS DOUBLE) AS total_deposits_k,
    CAST(net_income_k AS DOUBLE) AS net_income_k, npl_ratio_pct, rag_status,
    net_income_k / NULLIF(total_assets_k, 0) * 100 AS roa_pct, tier1_capital_ratio AS car
FROM ({_FILINGS})
"""

MART_REGULATORY_SUMMARY = f"""
SELECT {_CALENDAR_DATE} AS report_date, {METRICS}, {count_where("rag_status = 'Red'")} AS red_count,
    {count_where("rag_status = 'Amber'")} AS amber_count, {count_where("rag_status = 'Green'")} AS green_count,
    {count_where("rag_status = 'Unknown'")} AS unknown_count
FROM ({_FILINGS}) GROUP BY 1
"""

REGULATORY_METRICS = f"""
WITH filings AS ({_FILINGS}),
filtered AS (
    SELECT 'all' AS filter_name, * FROM filings
    UNION ALL SELECT 'green_institutions', * FROM filings WHERE rag_status = 'Green'
    UNION ALL SELECT 'high_risk_institutions', * FROM filings WHERE rag_status = 'Red'),
sliced AS (
    SELECT 'cert_number' AS dimension, CAST(cert_number AS VARCHAR) AS dimension_value, * FROM filtered
    UNION ALL SELECT 'rag_status', rag_status, * FROM filtered
    UNION ALL SELECT 'report_date', CAST(report_date AS VARCHAR), * FROM filtered
    UNION ALL SELECT 'total', NULL, * FROM filtered)
SELECT filter_name, dimension, dimension_value, {METRICS} FROM sliced GROUP BY ALL
"""

HIGH_RISK_INSTITUTIONS = f"SELECT * FROM ({_FILINGS}) WHERE npl_ratio_pct > 5"

RED_BANK_SUMMARY = f"""
SELECT count(cert_number) AS institution_count, avg(npl_ratio_pct) AS average_npl_ratio FROM ({HIGH_RISK_INSTITUTIONS})
"""

NPL_BY_RAG = f"""
SELECT rag_status, round(avg(npl_ratio_pct), 2) AS avg_npl_ratio, count(*) AS institution_count
FROM ({_FILINGS}) GROUP BY ALL ORDER BY avg_npl_ratio DESC NULLS LAST
"""

_ORDER_BY_ASSETS_DESC = "ORDER BY total_assets_k DESC, cert_number NULLS FIRST, total_deposits_k NULLS FIRST, rag_status"
_SIZE_COLUMNS = f"""cert_number, {ratio("total_assets_k", "1000000", 2)} AS total_assets_billions, total_deposits_k,
    rag_status"""

TOP_INSTITUTIONS = f"""
SELECT report_date, CAST(row_number() OVER (PARTITION BY report_date {_ORDER_BY_ASSETS_DESC}) AS INTEGER) AS rank_no,
    {_SIZE_COLUMNS}
FROM ({_FILINGS}) WHERE report_date IS NOT NULL QUALIFY rank_no <= 10
"""

LARGEST_INSTITUTIONS = f"""
SELECT CAST(row_number() OVER ({_ORDER_BY_ASSETS_DESC}) AS INTEGER) AS rank_no, {_SIZE_COLUMNS}
FROM ({_FILINGS}) QUALIFY rank_no <= 10
"""

LOSS_MAKING_SHARE = f"""
SELECT {count_where("netinc < 0")} AS loss_making_institutions,
    {ratio("100 * " + count_where("netinc < 0"), "count(*)", 2)} AS pct_of_total
FROM bank_filings
"""

LOW_CAPITAL_INSTITUTIONS = f"""
SELECT report_date, cert_number, institution_name, tier1_capital_ratio, total_assets_k, rag_status
FROM ({_FILINGS}) WHERE tier1_capital_ratio < 10
"""

LOSS_MAKERS_BY_REGION = """
SELECT repdte AS report_date, stname AS state_name, count(DISTINCT cert) AS loss_making_institutions
FROM bank_filings WHERE netinc < 0 AND repdte IS NOT NULL AND cert IS NOT NULL AND stname IS NOT NULL
GROUP BY repdte, stname
QUALIFY row_number() OVER (PARTITION BY repdte ORDER BY count(DISTINCT cert) DESC, stname) = 1
"""

STATE_LOSSES = """
SELECT repdte AS report_date, stname AS state_name, count(DISTINCT cert) AS institutions,
    count(DISTINCT cert) FILTER (netinc < 0) AS loss_making_institutions,
    CAST(row_number() OVER (PARTITION BY repdte ORDER BY loss_making_institutions DESC, stname) AS INTEGER) AS rank_no
FROM bank_filings WHERE repdte IS NOT NULL AND cert IS NOT NULL AND stname IS NOT NULL GROUP BY repdte, stname
"""

RAG_MIGRATION = f"""
WITH banks AS (
    SELECT cert_number, {_CALENDAR_DATE} AS day,
        arg_min(rag_status, list_position(['Red', 'Amber', 'Green', 'Unknown'], rag_status)) AS status
    FROM ({_FILINGS})
    WHERE cert_number IS NOT NULL AND regexp_full_match(CAST(report_date AS VARCHAR), '[0-9]{{4}}(0331|0630|0930|1231)')
    GROUP BY ALL),
earlier AS (SELECT cert_number, last_day(day + INTERVAL 3 MONTH) AS day, status FROM banks)
SELECT *, 100 * institutions / sum(institutions) OVER (PARTITION BY report_date, from_status) AS share_pct
FROM (
    SELECT day AS report_date, ifnull(earlier.status, 'Absent') AS from_status,
        ifnull(banks.status, 'Absent') AS to_status, count(*) AS institutions
    FROM earlier FULL JOIN banks USING (cert_number, day)
    WHERE day IN (SELECT day FROM banks INTERSECT SELECT day FROM earlier) GROUP BY ALL)
"""
