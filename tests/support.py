"""Test helpers for building synthetic raw tables and comparing results with DuckDB."""

from __future__ import annotations

import io
import json
import math
import os
from collections.abc import Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from pathlib import Path
from typing import Any

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import report_frame
from tallyhouse.sources import schemas

NAN, INF = math.nan, math.inf
SECONDS_PER_DAY = 86_400

_DUCKDB_TO_SPARK_TYPES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}

# Synthetic defaults for a valid row in each table. Tests override only the fields they exercise.
_VALID_ROW_DEFAULTS = {
    "card_transactions": {
        "isfraud": 0,
        "transactiondt": SECONDS_PER_DAY,
        "transactionamt": 10.0,
        "productcd": "W",
        "card4": "visa",
        "card6": "debit",
        "addr1": 315.0,
        "batch_no": 1,
    },
    "campaigns": {
        "age": 40,
        "job": "admin.",
        "contact": "cellular",
        "month": "may",
        "duration": 100,
        "y": "no",
    },
    "bank_filings": {
        "repdte": 20260331,
        "asset": 1000,
        "dep": 800,
        "netinc": 10,
        "lnlsnet": "100",
        "nperfv": "1",
    },
}
_AUTO_INCREMENT_COLUMNS = {"card_transactions": "transactionid", "bank_filings": "cert"}


def get_data_dir(name: str) -> str:
    """Return the path to a shared test dataset under TEST_DATA_DIR."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def frame(spark: SparkSession, schema: str, rows: Iterable[Sequence[Any]]) -> DataFrame:
    """Create a DataFrame from tuples, preserving NaN values."""
    return report_frame(spark, list(rows), schema)


def raw(
    spark: SparkSession, table: str, row_overrides: Iterable[Mapping[str, Any]]
) -> DataFrame:
    """Build a raw table by applying each mapping to a valid default row. IDs increment from 1; unset columns are null."""
    columns = schemas.TABLES[table]
    records = []
    for row_id, overrides in enumerate(row_overrides, 1):
        assert overrides.keys() <= columns.keys()
        records.append(
            {
                _AUTO_INCREMENT_COLUMNS.get(table): row_id,
                **_VALID_ROW_DEFAULTS.get(table, {}),
                **overrides,
            }
        )
    return frame(
        spark,
        schemas.to_ddl(columns),
        [[record.get(name) for name in columns] for record in records],
    )


def make_request_body(**overrides: Any) -> str:
    """Build a valid JSON scoring request for a typical synthetic payment, with the given field overrides."""
    fields = {
        "TransactionAmt": 25.5,
        "ProductCD": 4,
        "card4": 3,
        "card6": 1,
        "C1": 1,
        "C6": 1,
        "C13": 1,
    }
    return json.dumps(
        {**fields, "D1": 200, "D15": 200, "V201": -999, "V258": -999, **overrides}
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first."""
    return _sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def get_physical_plan(df: DataFrame) -> str:
    """Return the output of `explain("formatted")` as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def run_sql(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query over the Parquet tables in `data_dir` and return its schema and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{pattern}')"
            )
        result = connection.sql(sql)
        dtypes = [str(dtype).lower() for dtype in result.types]
        return (
            list(
                zip(
                    result.columns,
                    (_DUCKDB_TO_SPARK_TYPES.get(dtype, dtype) for dtype in dtypes),
                )
            ),
            result.fetchall(),
        )


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `df` has the same columns, types and rows as the SQL result, ignoring row order."""
    expected_dtypes, expected_rows = run_sql(sql, data_dir)
    assert df.dtypes == expected_dtypes
    assert_same_rows(rows(df), expected_rows)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, allowing floating-point summation error far smaller than a rounding step."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def _values_match(actual: Any, expected: Any) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-11) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected


def _sort_rows(records: Iterable[tuple]) -> list[tuple]:
    def sort_key(value: Any) -> tuple:
        if value is None:
            return (0,)
        if isinstance(value, float):
            return (2,) if math.isnan(value) else (1, round(value, 7))
        return (1, value)

    return sorted(records, key=lambda row: [sort_key(value) for value in row])
