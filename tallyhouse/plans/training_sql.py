"""DuckDB reference SQL for the feature table, the only deterministic output of `plans.training`."""

from tallyhouse.plans.common_sql import (
    TRANSACTION_TIE_BREAK,
    TRANSACTIONS_WITHOUT_NAN,
    finite,
)


def _numbers(column_names: str) -> str:
    return ", ".join(
        f"ifnull({finite(name)}, -999) AS {name}" for name in column_names.split()
    )


def _label_encode(column_names: str) -> str:
    return ", ".join(
        f"CAST(dense_rank() OVER (ORDER BY ifnull({name}, 'unknown')) - 1 AS INTEGER) AS {name}"
        for name in column_names.split()
    )


FEATURE_TABLE = f"""
SELECT transactionid, {_numbers("transactionamt")}, {_label_encode("productcd card4 card6")},
    {_numbers("c1 c6 c13 d1 d15 v201 v258")}, isfraud
FROM (
    FROM ({TRANSACTIONS_WITHOUT_NAN}) WHERE transactionid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transactionid
        ORDER BY transactiondt, batch_no, {TRANSACTION_TIE_BREAK}) = 1)
WHERE isfraud IN (0, 1)
"""
