"""Physical plan tests for performance at scale: column pruning, predicate pushdown and partial aggregation."""

import re

import pytest

from tallyhouse.ml.model import FraudModel
from tallyhouse.operators import risk
from tallyhouse.operators.dedupe import RepeatedIds, dedupe_transactions
from tallyhouse.plans import campaigns, dashboard, ingest, regulatory, scoring, trends
from tallyhouse.plans import risk as risk_plans
from tallyhouse.sources.tables import read_table
from tests.support import get_data_dir, get_physical_plan


def get_scanned_columns(plan):
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


def test_segment_totals_scan_five_columns_and_push_down_staging_filter(spark):
    plan = get_physical_plan(
        risk.segment_totals(risk_plans.stg_transactions(spark, get_data_dir("sf0.001")))
    )
    assert get_scanned_columns(plan) == [
        {"transactionid", "isfraud", "transactionamt", "card4", "addr1"}
    ]
    assert "GreaterThan(transactionamt,0.0)" in plan
    assert "partial_sum" in plan


def test_campaign_mart_uses_one_shuffle_and_no_sort(spark):
    plan = get_physical_plan(
        campaigns.build_campaign_mart(spark, get_data_dir("sf0.001"))
    )
    assert plan.count("hashpartitioning") == 1
    assert "Sort" not in plan


def test_top_k_and_deduplication_reduce_groups_before_shuffle(spark):
    assert "Partial" in get_physical_plan(
        regulatory.top_institutions(spark, get_data_dir("sf0.001"))
    )
    assert "partial_min" in get_physical_plan(
        ingest.dedupe_transactions(spark, get_data_dir("sf0.001"))
    )


def test_large_table_deduplication_skips_sort_for_unique_ids(spark, as_if_large):
    transactions = read_table(spark, get_data_dir("sf0.01"), "card_transactions")
    assert (
        RepeatedIds.of(transactions).key_filter.suspects(transactions).count()
        < 0.03 * transactions.count()
    )
    plan_tree = get_physical_plan(dedupe_transactions(transactions)).partition("\n\n")[
        0
    ]
    assert "Sort" not in plan_tree.partition("LeftSemi")[2] and "LeftAnti" in plan_tree


def test_scoring_uses_single_vectorized_udf(spark):
    plan = get_physical_plan(scoring.score_transactions(spark, get_data_dir("sf0.001")))
    assert len(re.findall(r"\) ArrowEvalPython", plan)) == 1
    assert "BatchEvalPython" not in plan
    assert [len(columns) for columns in get_scanned_columns(plan)] == [13]


def test_scoring_prunes_unused_passthrough_columns(spark):
    data_dir = get_data_dir("sf0.001")
    model = FraudModel.from_trees(read_table(spark, data_dir, "model_trees"))
    scored_df = model.score(read_table(spark, data_dir, "card_transactions")).select(
        "addr1", "card4", "log_odds"
    )
    assert get_scanned_columns(get_physical_plan(scored_df)) == [
        {"addr1", *model.trees.features}
    ]


@pytest.mark.parametrize(
    "query",
    [
        dashboard.daily_fraud_groups,
        risk_plans.customer_channel_360,
        risk_plans.suppress_targets,
        campaigns.stg_campaigns,
        trends.rfm_segments,
    ],
    ids=lambda query: query.__name__,
)
def test_large_tables_avoid_cross_joins_and_single_partition_shuffles(
    spark, as_if_large, query
):
    plan = get_physical_plan(query(spark, get_data_dir("sf0.01")))
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|Arguments: SinglePartition", plan
    )
