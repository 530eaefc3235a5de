"""Raw table schemas, defined as ordered mappings of column name to Spark type."""

from __future__ import annotations

from collections.abc import Mapping

Columns = Mapping[str, str]

CARD_TRANSACTIONS: Columns = {
    "transactionid": "bigint",
    "isfraud": "bigint",
    "transactiondt": "bigint",
    "transactionamt": "double",
    "productcd": "string",
    "card1": "bigint",
    "card2": "double",
    "card4": "string",
    "card6": "string",
    "addr1": "double",
    "addr2": "double",
    "p_emaildomain": "string",
    "r_emaildomain": "string",
    "c1": "double",
    "c2": "double",
    "c6": "double",
    "c13": "double",
    "d1": "double",
    "d7": "double",
    "d15": "double",
    "m1": "string",
    "v12": "double",
    "v201": "double",
    "v258": "double",
    "batch_no": "bigint",
}

TXN_IDENTITY: Columns = {
    "transactionid": "bigint",
    "id_01": "double",
    "id_02": "double",
    "id_12": "string",
    "id_31": "string",
    "devicetype": "string",
    "deviceinfo": "string",
}

CAMPAIGNS: Columns = {
    "age": "bigint",
    "job": "string",
    "marital": "string",
    "education": "string",
    "in_default": "string",
    "housing": "string",
    "loan": "string",
    "contact": "string",
    "month": "string",
    "day_of_week": "string",
    "duration": "bigint",
    "campaign": "bigint",
    "pdays": "bigint",
    "previous": "bigint",
    "poutcome": "string",
    "emp_var_rate": "double",
    "cons_price_idx": "double",
    "cons_conf_idx": "double",
    "euribor3m": "double",
    "nr_employed": "double",
    "y": "string",
}

CAMPAIGN_LINES: Columns = {"file_id": "bigint", "line_no": "bigint", "line": "string"}

OFFER_TARGETS: Columns = {
    "target_id": "bigint",
    "offer_code": "string",
    "billing_zip": "string",
    "card_network": "string",
}

OFFER_CONTACTS: Columns = {
    "contact_id": "bigint",
    "contacted_at": "timestamp_ntz",
    "offer_code": "string",
    "billing_zip": "string",
    "card_network": "string",
    "contact_channel": "string",
    "subscribed": "bigint",
}

# Amounts are in thousands of USD. The two loan columns arrive as strings and may contain non-numeric values.
BANK_FILINGS: Columns = {
    "repdte": "bigint",
    "cert": "bigint",
    "instname": "string",
    "asset": "bigint",
    "dep": "bigint",
    "netinc": "bigint",
    "intinc": "bigint",
    "nonii": "bigint",
    "lnlsnet": "string",
    "nperfv": "string",
    "tier1rbc": "double",
    "stname": "string",
}

FILING_UPDATES: Columns = {
    "update_id": "bigint",
    "received_at": "timestamp_ntz",
    **BANK_FILINGS,
}

FILING_PAGES: Columns = {
    "page_id": "bigint",
    "fetched_at": "timestamp_ntz",
    "body": "string",
}

SCORE_REQUESTS: Columns = {
    "request_id": "bigint",
    "received_at": "timestamp_ntz",
    "body": "string",
}

REQUEST_OUTCOMES: Columns = {
    "outcome_id": "bigint",
    "request_id": "bigint",
    "reported_at": "timestamp_ntz",
    "isfraud": "bigint",
}

MODEL_TREES: Columns = {
    "tree_id": "bigint",
    "nodes": (
        "array<struct<node_id:int, feature:string, threshold:double, lt_node:int, ge_node:int,"
        " leaf_value:double, cover:double>>"
    ),
}

TABLES: Mapping[str, Columns] = {
    "card_transactions": CARD_TRANSACTIONS,
    "txn_identity": TXN_IDENTITY,
    "campaigns": CAMPAIGNS,
    "campaign_lines": CAMPAIGN_LINES,
    "offer_targets": OFFER_TARGETS,
    "offer_contacts": OFFER_CONTACTS,
    "bank_filings": BANK_FILINGS,
    "filing_updates": FILING_UPDATES,
    "filing_pages": FILING_PAGES,
    "score_requests": SCORE_REQUESTS,
    "request_outcomes": REQUEST_OUTCOMES,
    "model_trees": MODEL_TREES,
}


def to_ddl(columns: Columns) -> str:
    """Convert a column mapping to a DDL schema string."""
    return ", ".join(
        f"`{name.replace('`', '``')}` {dtype}" for name, dtype in columns.items()
    )
