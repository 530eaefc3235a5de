"""Tests for validating marts before publishing and running ad hoc queries on published marts."""

import pytest

from tallyhouse.errors import MissingInputError, QualityError, InvalidQueryError
from tallyhouse.jobs import refresh
from tallyhouse.jobs.questions import run_mart_query
from tallyhouse.sources.warehouse import Warehouse
from tests.support import get_data_dir, raw, rows


def make_raw_inputs(spark, frauds, size=100):
    overrides = [{"addr1": float(i), "isfraud": int(i < frauds)} for i in range(size)]
    return raw(spark, "card_transactions", overrides), raw(spark, "campaigns", [{}])


@pytest.fixture(scope="module")
def published(spark):
    warehouse = Warehouse.scratch(spark)
    refresh.validate_and_publish_marts(*make_raw_inputs(spark, frauds=6), warehouse)[
        0
    ].enforce()
    return warehouse


@pytest.mark.parametrize(
    ("frauds", "size", "rate"),
    [(4, 50, 8.0), (0, 0, None)],
    ids=["too many frauds", "empty"],
)
def test_failed_mart_validation_halts_run_and_preserves_published_marts(
    spark, published, frauds, size, rate
):
    result, checks = refresh.validate_and_publish_marts(
        *make_raw_inputs(spark, frauds, size), published
    )
    assert [(row.observed_value, row.success) for row in checks] == [
        (rate, False),
        *[(0.0, True)] * 3,
    ]
    with pytest.raises(QualityError, match="overall_fraud_rate"):
        result.enforce()
    assert refresh.published_marts(published).read("mart_customer_360").count() == 100


def test_full_query_result_is_stored_and_overwrites_previous_result(published):
    run_mart_query("SELECT 1 AS one", "zips", published)
    query = "WITH zips AS (SELECT * FROM mart_customer_360) SELECT * FROM zips WHERE total_fraud_events = 0;"
    run_mart_query(query, "zips", published)
    assert published.read("answers.zips").count() == 94


@pytest.mark.parametrize(
    "question",
    [
        "INSERT OVERWRITE mart_customer_360 SELECT * FROM mart_customer_360 LIMIT 0",
        "DROP VIEW mart_customer_360",
        "SELECT no_such_column FROM mart_customer_360",
        "SELECT 1 / total_fraud_events AS share FROM mart_customer_360",
        "SELECT (SELECT count(*) FROM parquet.`{elsewhere}`) AS calls FROM mart_customer_360",
        "SELECT java_method('java.lang.System', 'lineSeparator') AS ending",
    ],
)
def test_rejects_invalid_or_unsafe_mart_queries(published, question):
    run_mart_query("SELECT 1 AS one", "last", published)
    with pytest.raises(InvalidQueryError):
        run_mart_query(
            question.format(elsewhere=f"{get_data_dir('sf0.001')}/campaigns.parquet"),
            "last",
            published,
        )
    assert rows(published.read("answers.last")) == [(1,)]
    assert refresh.published_marts(published).read("mart_customer_360").count() == 100


def test_query_requires_published_marts(warehouse):
    with pytest.raises(MissingInputError):
        run_mart_query("SELECT 1 AS one", "first", warehouse)
