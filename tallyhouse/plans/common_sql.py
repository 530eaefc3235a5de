"""DuckDB SQL fragments shared by the `*_sql.py` modules, independent of the library's own logic and thresholds."""

from __future__ import annotations

from collections.abc import Iterable


def as_decimal(expr: str) -> str:
    """Cast a double to a decimal via its shortest string representation."""
    return f"CAST(CAST({expr} AS VARCHAR) AS DECIMAL(32, 12))"


def as_double(expr: str) -> str:
    """Cast a decimal to the nearest double."""
    return f"CAST(CAST({expr} AS VARCHAR) AS DOUBLE)"


def finite(expr: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def ratio(numerator: str, denominator: str, scale: int) -> str:
    """Divide two integers, rounding half away from zero to `scale` decimal places."""
    dividend = f"CAST({numerator} AS HUGEINT)"
    divisor = f"CAST(NULLIF({denominator}, 0) AS HUGEINT)"
    scaled_quotient = (
        f"(2 * abs({dividend}) * {10**scale} + {divisor}) // (2 * {divisor})"
    )
    return f"CAST(sign({dividend}) * ({scaled_quotient}) AS DOUBLE) / {10**scale}"


def sum_money(expr: str) -> str:
    """Sum doubles using exact decimal arithmetic and round to two decimal places."""
    return as_double(f"round(sum({as_decimal(expr)}), 2)")


def mean(expr: str, scale: int) -> str:
    """Average doubles using exact arithmetic and round to `scale` decimal places."""
    scaled_sum = f"replace(CAST(sum({as_decimal(expr)}) AS VARCHAR), '.', '')"
    return ratio(scaled_sum, f"CAST(count({expr}) AS HUGEINT) * {10**12}", scale)


def total(expr: str) -> str:
    """Sum integers and cast the result to BIGINT."""
    return f"CAST(sum({expr}) AS BIGINT)"


def count_where(condition: str) -> str:
    """Count the rows that satisfy `condition`."""
    return f"count(*) FILTER (WHERE {condition})"


def pct(numerator: str, denominator: str) -> str:
    """Compute an unrounded percentage, or null if the denominator is zero."""
    return f"CAST({numerator} AS DOUBLE) * 100 / NULLIF({denominator}, 0)"


def without_nan(table: str, columns: Iterable[str]) -> str:
    """Select from `table`, replacing NaN with null in `columns`."""
    replacements = ", ".join(
        f"CASE WHEN NOT isnan({name}) THEN {name} END AS {name}" for name in columns
    )
    return f"SELECT * REPLACE ({replacements}) FROM {table}"


TRANSACTIONS_WITHOUT_NAN = without_nan(
    "card_transactions",
    "transactionamt card2 addr1 addr2 c1 c2 c6 c13 d1 d7 d15 v12 v201 v258".split(),
)
CALLS_WITHOUT_NAN = without_nan(
    "campaigns",
    "emp_var_rate cons_price_idx cons_conf_idx euribor3m nr_employed".split(),
)

TRANSACTION_TIE_BREAK = """isfraud, transactiondt, transactionamt, productcd, card1, card2, card4, card6, addr1, addr2,
    p_emaildomain, r_emaildomain, c1, c2, c6, c13, d1, d7, d15, m1, v12, v201, v258"""
