"""DuckDB reference SQL for `plans.scoring`. Feature attributions are tested by brute force instead."""

from tallyhouse.plans.common_sql import finite, count_where
from tallyhouse.plans.dashboard_sql import MART_FRAUD_DASHBOARD
from tallyhouse.plans.regulatory_sql import parse_number
from tallyhouse.plans.risk_sql import CUSTOMER_RISK_PROFILE

# Validation predicate for the parsed numeric value of each request field.
_REQUEST_FIELDS = {
    "TransactionAmt": "transactionamt > 0 AND transactionamt <= 50000",
    "ProductCD": "productcd IN (0, 1, 2, 3, 4)",
    "card4": "card4 IN (0, 1, 2, 3)",
    "card6": "card6 IN (0, 1)",
    **{name: f"{name} >= 0" for name in ("C1", "C6", "C13")},
    **{name: f"{name} IS NOT NULL" for name in ("D1", "D15", "V201", "V258")},
}
_FEATURES = [name.lower() for name in _REQUEST_FIELDS]

# Category values, ordered by their encoded index.
_CATEGORY_ENCODINGS = {
    "productcd": "['C', 'H', 'R', 'S', 'W']",
    "card4": "['amex', 'discover', 'mastercard', 'visa']",
    "card6": "['credit', 'debit']",
}


def _scoring_sql(source_sql: str) -> str:
    """Build SQL that adds log-odds `m` and probability `p` to a query with a `features` list column."""
    return f"""
    WITH RECURSIVE numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM ({source_sql})),
    nodes AS MATERIALIZED (SELECT tree_id, unnest(nodes, recursive := true) FROM model_trees),
    walk AS (
        SELECT row_no, unnest((SELECT list(tree_id) FROM model_trees)) AS tree_id, 0 AS node_id FROM numbered
        UNION ALL
        SELECT row_no, tree_id, if(features[list_position({_FEATURES}, feature)] < threshold, lt_node, ge_node)
        FROM walk JOIN nodes USING (tree_id, node_id) JOIN numbered USING (row_no) WHERE feature IS NOT NULL),
    margins AS (
        SELECT row_no, sum(leaf_value ORDER BY tree_id) AS m FROM walk JOIN nodes USING (tree_id, node_id)
        WHERE feature IS NULL GROUP BY row_no)
    SELECT *, 1 / (1 + exp(-m)) AS p FROM numbered JOIN margins USING (row_no)"""


def _encode_raw_feature(name: str) -> str:
    value = (
        f"NULLIF(list_position({_CATEGORY_ENCODINGS[name]}, {name}), 0) - 1"
        if name in _CATEGORY_ENCODINGS
        else finite(name)
    )
    return f"CAST(ifnull({value}, -999) AS DOUBLE)"


_DECISION_COLUMNS = """round_even(p, 4) AS fraud_probability,
    CASE WHEN p > 0.8 THEN 'Critical' WHEN p > 0.5 THEN 'High' WHEN p > 0.2 THEN 'Medium' ELSE 'Low' END AS risk_band,
    CASE risk_band WHEN 'Critical' THEN 'Block transaction immediately -- contact customer'
        WHEN 'High' THEN 'Request step-up authentication (OTP / biometric)'
        WHEN 'Medium' THEN 'Flag for manual review within 24 hours' ELSE 'Approve' END AS recommendation"""

_PARSED_FIELDS = ", ".join(
    parse_number(f"(document ->> '$.{name}')") + f" AS {name.lower()}"
    for name in _REQUEST_FIELDS
)
_FIELD_ERRORS = ", ".join(
    f"if({predicate}, NULL, '{name}')" for name, predicate in _REQUEST_FIELDS.items()
)

CHECKED_REQUESTS = f"""
SELECT *, if(json_type(document) = 'OBJECT', concat_ws(',', {_FIELD_ERRORS}), 'body') AS errors
FROM (
    SELECT request_id, received_at, document, {_PARSED_FIELDS}
    FROM (SELECT DISTINCT request_id, received_at, TRY_CAST(body AS JSON) AS document FROM score_requests))
"""

VALIDATE_REQUESTS = (
    f"SELECT request_id, errors = '' AS valid, errors FROM ({CHECKED_REQUESTS})"
)

_VALID_REQUESTS = f"SELECT request_id, [{', '.join(_FEATURES)}] AS features FROM ({CHECKED_REQUESTS}) WHERE errors = ''"

REQUEST_DECISIONS = (
    f"SELECT request_id, {_DECISION_COLUMNS} FROM ({_scoring_sql(_VALID_REQUESTS)})"
)

SCORED_TRANSACTIONS = _scoring_sql(
    f"SELECT *, [{', '.join(map(_encode_raw_feature, _FEATURES))}] AS features FROM card_transactions"
)

SCORE_TRANSACTIONS = (
    f"SELECT transactionid, isfraud, {_DECISION_COLUMNS} FROM ({SCORED_TRANSACTIONS})"
)

SCORED_FRAUD_DASHBOARD = f"""
WITH scores AS (
    SELECT CAST(TIMESTAMP '2017-11-30' + to_seconds(transactiondt) AS DATE) AS day,
        [ifnull(productcd, 'unknown'), ifnull(card4, 'unknown'), ifnull(card6, 'unknown'),
            ifnull(risk_band, 'Unknown')] AS labels,
        avg(p) AS avg_fraud_probability
    FROM ({SCORED_TRANSACTIONS})
    LEFT JOIN ({CUSTOMER_RISK_PROFILE}) ON CAST(billing_zip AS DOUBLE) = trunc(addr1) AND card_network = card4
    WHERE transactionid IS NOT NULL AND isfraud IS NOT NULL AND {finite("transactionamt")} > 0 GROUP BY ALL)
SELECT mart.*, avg_fraud_probability
FROM ({MART_FRAUD_DASHBOARD}) mart
JOIN scores ON day IS NOT DISTINCT FROM txn_date AND labels = [product_code, card_network, card_type, risk_band]
"""

ROC_AUC = f"""
SELECT *, ifnull(auc >= 0.85, false) AS meets_target
FROM (
    SELECT {count_where("isfraud = 1")} AS positives, {count_where("isfraud = 0")} AS negatives,
        (sum(mid_rank * isfraud) - positives * (positives + 1) / 2) / NULLIF(positives * negatives, 0) AS auc
    FROM (
        SELECT isfraud, rank() OVER (ORDER BY m) + (count(*) OVER (PARTITION BY m) - 1) / 2 AS mid_rank
        FROM ({SCORED_TRANSACTIONS}) WHERE isfraud IN (0, 1)))
"""

CONFUSION_MATRIX = f"""
SELECT cutoff_pct, label, prediction, count(p) AS row_count
FROM (SELECT *, unnest([0, 1]) AS prediction
    FROM (SELECT *, unnest([0, 1]) AS label FROM (SELECT unnest([20, 50, 80]) AS cutoff_pct)))
LEFT JOIN ({SCORED_TRANSACTIONS}) ON isfraud = label AND CAST(p > cutoff_pct / 100 AS INTEGER) = prediction
GROUP BY ALL
"""

CLASSIFICATION_REPORT = f"""
WITH classes AS (
    SELECT class, sum(row_count) FILTER (label = class AND prediction = class) AS hits,
        sum(row_count) FILTER (label = class) AS n,
        ifnull(hits / NULLIF(sum(row_count) FILTER (prediction = class), 0), 0) AS p,
        ifnull(hits / NULLIF(n, 0), 0) AS r, ifnull(2 * p * r / NULLIF(p + r, 0), 0) AS f
    FROM (SELECT *, unnest([0, 1]) AS class FROM ({CONFUSION_MATRIX}) WHERE cutoff_pct = 50) GROUP BY class),
lines AS (
    SELECT CAST(class AS VARCHAR) AS line, p, r, f, 1 AS divisor, n FROM classes
    UNION ALL SELECT 'accuracy', sum(hits), sum(hits), sum(hits), sum(n), sum(n) FROM classes
    UNION ALL SELECT 'macro avg', sum(p), sum(r), sum(f), 2, sum(n) FROM classes
    UNION ALL SELECT 'weighted avg', sum(p * n), sum(r * n), sum(f * n), sum(n), sum(n) FROM classes)
SELECT line, p / greatest(divisor, 1) AS precision_score, r / greatest(divisor, 1) AS recall_score,
    f / greatest(divisor, 1) AS f1_score, CAST(n AS BIGINT) AS support
FROM lines
"""

LATEST_LABELLED_OUTCOMES = """
FROM request_outcomes WHERE isfraud IN (0, 1)
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY reported_at DESC, outcome_id DESC) = 1
"""

_HISTORY_AND_REQUESTS = f"""
SELECT 'history' AS source, features, m, p, transactionamt, isfraud FROM ({SCORED_TRANSACTIONS})
UNION ALL
SELECT 'served', features, m, p, features[1], isfraud
FROM ({_scoring_sql(_VALID_REQUESTS)}) LEFT JOIN ({LATEST_LABELLED_OUTCOMES}) USING (request_id)"""

DECISION_OUTCOMES = f"""
WITH payments AS (
    SELECT source, p, ifnull(isfraud, -1) AS label, greatest({finite("transactionamt")}, 0) AS amount
    FROM ({_HISTORY_AND_REQUESTS})
    UNION ALL SELECT *, unnest([0.9, 0.6, 0.3, 0.0]), NULL, 0 FROM unnest(['history', 'served']))
SELECT source, risk_band, recommendation, {count_where("label = 1")} AS fraud_count,
    {count_where("label = 0")} AS honest_count, {count_where("label NOT IN (0, 1)")} AS unlabelled_count,
    sum(if(label = 1, amount, 0)) AS fraud_value, sum(if(label = 0, amount, 0)) AS honest_value,
    100 * fraud_count / NULLIF(sum(fraud_count) OVER (PARTITION BY source), 0) AS fraud_share_pct,
    100 * honest_count / NULLIF(sum(honest_count) OVER (PARTITION BY source), 0) AS honest_share_pct
FROM (SELECT *, {_DECISION_COLUMNS} FROM payments) GROUP BY source, risk_band, recommendation
"""

OUTCOME_DELAY = f"""
SELECT risk_band, count(*) AS requests, count(isfraud) AS decided_count, {count_where("isfraud = 1")} AS fraud_count,
    avg(if(days < 0, 0, days)) AS avg_delay_days,
    100 * {count_where("isfraud = 1 AND days <= 7")} / NULLIF(fraud_count, 0) AS frauds_within_7d_pct,
    100 * {count_where("isfraud = 1 AND days <= 30")} / NULLIF(fraud_count, 0) AS frauds_within_30d_pct,
    100 * {count_where("isfraud = 1 AND days <= 90")} / NULLIF(fraud_count, 0) AS frauds_within_90d_pct
FROM (
    SELECT isfraud, date_diff('day', received_at, reported_at) AS days, {_DECISION_COLUMNS}
    FROM ({_scoring_sql(_VALID_REQUESTS)})
    JOIN (SELECT DISTINCT request_id, received_at FROM score_requests) USING (request_id)
    LEFT JOIN ({LATEST_LABELLED_OUTCOMES}) USING (request_id))
GROUP BY risk_band
"""

SCORE_CALIBRATION = f"""
SELECT CAST(least(floor(10 * p) + 1, 10) AS INTEGER) AS bin_no, count(*) AS total_transactions,
    {count_where("isfraud = 1")} AS fraud_count, 100 * avg(p) AS predicted_rate_pct,
    100 * avg(isfraud) AS observed_rate_pct
FROM ({SCORED_TRANSACTIONS}) WHERE isfraud IN (0, 1) GROUP BY bin_no
"""

FEATURE_DRIFT = f"""
WITH cells AS (
    SELECT source = 'history' AS old, unnest({[*_FEATURES, "log_odds"]}) AS feature, unnest(features || [m]) AS value
    FROM ({_HISTORY_AND_REQUESTS})),
shares AS (
    SELECT *, count_if(known AND old) OVER up_to / NULLIF(count_if(known AND old) OVER whole, 0)
        - count_if(known AND NOT old) OVER up_to / NULLIF(count_if(known AND NOT old) OVER whole, 0) AS gap
    FROM (SELECT *, value <> -999 OR feature = 'log_odds' AS known FROM cells)
    WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY value))
SELECT feature, {count_where("old AND known")} AS history_known, {count_where("old AND NOT known")} AS history_missing,
    {count_where("NOT old AND known")} AS served_known, {count_where("NOT old AND NOT known")} AS served_missing,
    max(abs(gap)) AS ks_distance
FROM shares GROUP BY feature
"""
