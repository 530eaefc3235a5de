"""Tests that every built-in query with reference SQL returns the same columns and rows as DuckDB."""

import importlib
import os

import pytest

from tallyhouse.plans import scoring, scoring_sql
from tallyhouse.plans.catalog import reports
from tests.support import assert_matches_sql, get_data_dir, rows


def _get_reference_sql(query):
    return getattr(
        importlib.import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
    )


REPORTS_WITH_SQL = [
    name for name, query in reports().items() if _get_reference_sql(query)
]


@pytest.mark.parametrize("name", REPORTS_WITH_SQL)
def test_query_matches_reference_sql(spark, name):
    query = reports()[name]
    data_dir = get_data_dir("sf0.01")
    assert_matches_sql(query(spark, data_dir), _get_reference_sql(query), data_dir)


@pytest.mark.parametrize("name", REPORTS_WITH_SQL)
def test_query_matches_reference_sql_with_nulls_and_duplicate_keys(spark, name):
    query = reports()[name]
    data_dir = get_data_dir("odd")
    if not os.path.isdir(data_dir):
        pytest.skip("The test data has no copy with odd rows")
    assert_matches_sql(query(spark, data_dir), _get_reference_sql(query), data_dir)


def test_request_decisions_match_reference_sql_and_have_single_model_version(spark):
    data_dir = get_data_dir("sf0.01")
    decisions = scoring.score_request_batch(spark, data_dir)
    assert_matches_sql(
        decisions.drop("model_version"), scoring_sql.REQUEST_DECISIONS, data_dir
    )
    [(version,)] = set(rows(decisions, "model_version"))
    assert version.startswith("trees40-")
