"""DuckDB reference queries for `plans.ingest`."""

from tallyhouse.plans.common_sql import (
    TRANSACTION_TIE_BREAK,
    TRANSACTIONS_WITHOUT_NAN,
    without_nan,
)
from tallyhouse.plans.regulatory_sql import METRICS, parse_number, regulatory_rows
from tallyhouse.sources.schemas import CAMPAIGNS


def _cast_text(expr: str, dtype: str) -> str:
    if dtype == "bigint":
        return rf"CASE WHEN regexp_full_match(trim({expr}), '[+-]?\d+(\.0*)?') THEN TRY_CAST({expr} AS BIGINT) END"
    return parse_number(expr) if dtype == "double" else f"NULLIF({expr}, '')"


def _extract_page_fields(field_names: str, dtype: str) -> str:
    return ", ".join(
        _cast_text(f"(entry ->> '$.data.{name.upper()}')", dtype) + f" AS {name}"
        for name in field_names.split()
    )


def _fill_nulls(column_names: str, fill_value: str) -> str:
    return ", ".join(
        f"ifnull({name}, {fill_value}) AS {name}" for name in column_names.split()
    )


_DEDUPED_TRANSACTIONS = f"""
SELECT *, count(*) OVER (PARTITION BY transactionid) AS copies FROM ({TRANSACTIONS_WITHOUT_NAN})
WHERE transactionid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transactionid ORDER BY transactiondt, batch_no, {TRANSACTION_TIE_BREAK}) = 1
"""

DEDUPE_TRANSACTIONS = f"""
SELECT transactionid, isfraud, transactiondt, transactionamt, productcd, card4, card6, addr1, batch_no, copies
FROM ({_DEDUPED_TRANSACTIONS})
"""

LOAD_TRANSACTIONS_GUARDED = f"""
SELECT transactionid, {_fill_nulls("isfraud transactiondt transactionamt", "-999")},
    {_fill_nulls("productcd card4", "'unknown'")}, {_fill_nulls("addr1", "-999")}, {_fill_nulls("r_emaildomain", "'unknown'")},
    {_fill_nulls("d15 v258 id_02", "-999")}, {_fill_nulls("devicetype deviceinfo", "'unknown'")}
FROM ({_DEDUPED_TRANSACTIONS}) LEFT JOIN (
    FROM ({without_nan("txn_identity", ["id_01", "id_02"])})
    QUALIFY row_number() OVER (PARTITION BY transactionid
        ORDER BY id_01, id_02, id_12, id_31, devicetype, deviceinfo) = 1) USING (transactionid)
"""

RECONCILE_COUNTS = """
SELECT *, source_rows = stored_rows AS counts_match
FROM (
    SELECT (SELECT count(*) FROM card_transactions) AS source_rows,
        (SELECT count(*) FROM card_transactions LEFT JOIN txn_identity USING (transactionid)) AS stored_rows,
        (SELECT count(*) FROM card_transactions SEMI JOIN txn_identity USING (transactionid)) AS matched_rows,
        (SELECT count(*) FROM (SELECT 1 FROM txn_identity SEMI JOIN card_transactions USING (transactionid)
            GROUP BY transactionid HAVING count(*) > 1)) AS multiplied_ids,
        (SELECT count(*) FROM txn_identity ANTI JOIN card_transactions USING (transactionid)) AS orphan_identity_rows)
"""

_CALL_FIELDS = ", ".join(
    _cast_text(f"record.fields[list_position(header.names, '{name}')]", dtype)
    + f" AS {name}"
    for name, dtype in CAMPAIGNS.items()
)

LOAD_CAMPAIGNS = f"""
WITH split AS (
    SELECT file_id, line_no, [
        if(starts_with(field, '"'), replace(regexp_replace(field[2:], '"$', ''), '""', '"'), field)
        FOR field IN regexp_extract_all(';' || line, ';("(?:[^"]|"")*"?|[^;]*)', 1)] AS fields
    FROM campaign_lines WHERE line <> ''),
header AS (
    SELECT file_id, [if(field = 'default', 'in_default', replace(field, '.', '_')) FOR field IN fields] AS names
    FROM split WHERE line_no = 1),
calls AS (SELECT file_id, {_CALL_FIELDS} FROM split record LEFT JOIN header USING (file_id) WHERE line_no <> 1)
SELECT * FROM calls
QUALIFY bool_and(ifnull(y IN ('yes', 'no') AND age BETWEEN 0 AND 120, false)) OVER (PARTITION BY file_id)
"""

FLATTEN_FILING_PAGES = f"""
SELECT * FROM (
    SELECT {_extract_page_fields("repdte cert", "bigint")}, {_extract_page_fields("instname", "string")},
        {_extract_page_fields("asset dep netinc intinc nonii", "bigint")}, {_extract_page_fields("lnlsnet nperfv tier1rbc", "double")}
    FROM (SELECT unnest(json_extract(TRY_CAST(body AS JSON), '$.data[*]')) AS entry FROM filing_pages))
WHERE repdte = 20260331
"""

REGULATORY_REFRESH = f"""
SELECT rag_status, count(*) AS row_count, {METRICS}
FROM ({regulatory_rows(f"({FLATTEN_FILING_PAGES})")}) GROUP BY rag_status
"""

UPSERT_QUARTER = """
WITH winners AS (
    SELECT * EXCLUDE (update_id, received_at), update_id FROM filing_updates
    WHERE cert IS NOT NULL AND repdte IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cert, repdte ORDER BY received_at DESC, update_id DESC) = 1)
SELECT *, CAST(NULL AS BIGINT) AS update_id FROM bank_filings ANTI JOIN winners USING (cert, repdte)
UNION ALL SELECT * FROM winners
"""

HEAD_SAMPLE = f"""
SELECT batch_no, transactionid, isfraud, transactiondt, transactionamt, NULLIF(productcd, '') AS productcd,
    NULLIF(card4, '') AS card4, addr1
FROM (FROM ({TRANSACTIONS_WITHOUT_NAN}) ORDER BY batch_no, transactionid, {TRANSACTION_TIE_BREAK} LIMIT 1000)
"""
