"""Tests for joins, row numbering and deduplication with skewed keys and heavily duplicated rows."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number, spark_partition_id, when

from tallyhouse.operators import bloom
from tallyhouse.operators.bloom import KeyBloomFilter
from tallyhouse.operators.dedupe import dedupe_transactions, first_per_key
from tallyhouse.operators.joins import skew_safe_join
from tallyhouse.operators.ranking import flag_top, top_per_group, with_row_number
from tests.support import NAN, frame, get_physical_plan, raw, rows


def _get_max_partition_size(df):
    return max(count for _, count in df.groupBy(spark_partition_id()).count().collect())


@pytest.fixture
def lopsided(spark):
    """Return skewed join inputs: key 1 is hot on the left, 2 on the right, 3 on both; 4 and null are hot but unmatched."""
    left_keys = [1] * 60 + [2] + [3] * 30 + [4] * 40 + [None] * 40 + list(range(10, 30))
    right_keys = [1] + [2] * 50 + [3] * 20 + [None] * 20 + list(range(20, 40))
    left_df = frame(
        spark, "key int, a int", [(key, i % 3) for i, key in enumerate(left_keys)]
    )
    return left_df, frame(
        spark, "key int, b int", [(key, i) for i, key in enumerate(right_keys)]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(lopsided, as_if_large, how):
    left_df, right_df = lopsided
    salted_df = skew_safe_join(left_df, right_df, ["key"], how)
    expected_df = left_df.join(right_df, "key", how)
    assert "_left_salt" in get_physical_plan(salted_df)
    assert salted_df.columns == expected_df.columns
    assert rows(salted_df) == rows(expected_df)


def test_small_right_side_is_broadcast_without_shuffling_left(lopsided):
    left_df, right_df = lopsided
    joined_df = skew_safe_join(left_df, right_df, ["key"], "left")
    assert "BroadcastHashJoin" in get_physical_plan(joined_df)
    assert "hashpartitioning" not in get_physical_plan(joined_df)
    assert rows(joined_df) == rows(left_df.join(right_df, "key", "left"))


def test_identical_hot_key_rows_are_spread_across_partitions(spark, as_if_large):
    facts_df = spark.range(90_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 0, id) AS id"
    )
    joined_df = skew_safe_join(facts_df, spark.range(90_000), ["id"])
    assert joined_df.count() == 90_000
    assert (
        _get_max_partition_size(joined_df)
        < 25_000
        < 30_000
        < _get_max_partition_size(facts_df.join(spark.range(90_000), "id"))
    )


def test_hot_key_clustered_on_both_sides_is_spread_across_partitions(
    spark, as_if_large
):
    ids_df = spark.range(100_000, numPartitions=8).selectExpr(
        "if(id < 2000, 0, id) AS id"
    )
    joined_df = skew_safe_join(ids_df, ids_df, ["id"], "left")
    assert joined_df.count() == 2000 * 2000 + 98_000
    assert _get_max_partition_size(joined_df) < 1_500_000


def test_bloom_filter_splits_table_with_few_false_positives(spark):
    df = spark.range(30_000).selectExpr("nullif(id, 1) AS id", "'extra' AS word")
    bloom_filter = KeyBloomFilter.of(spark.range(0, 30_000, 10), "id", 3000)
    candidates_df = bloom_filter.suspects(df)
    unmatched_df = bloom_filter.others(df)
    assert rows(candidates_df.union(unmatched_df)) == rows(df)
    assert (
        candidates_df.filter("id % 10 = 0").count() == 3000
        and candidates_df.count() < 3300
    )


def test_full_outer_join_is_rejected(lopsided):
    with pytest.raises(ValueError, match="Join type"):
        skew_safe_join(*lopsided, ["key"], "full")


def test_row_numbers_match_global_window(spark, as_if_large):
    df = spark.range(3000).select(
        when(col("id") % 7 > 0, F.hash("id") % 50).alias("a"), col("id") % 11
    )
    df = df.toDF("a", "b")
    order_by = [desc("a"), "b"]
    expected_df = df.select("*", row_number().over(Window.orderBy(order_by)))
    assert rows(with_row_number(df, order_by, "n")) == rows(expected_df)


def test_identical_rows_are_numbered_across_partitions(spark, as_if_large):
    numbered_df = with_row_number(
        spark.range(8000, numPartitions=8).select((col("id") * 0).alias("a")),
        ["a"],
        "n",
    )
    assert rows(numbered_df, "n") == [(n,) for n in range(1, 8001)]
    assert _get_max_partition_size(numbered_df) <= 2000


def test_row_numbering_handles_empty_input(spark):
    assert rows(with_row_number(frame(spark, "a int", []), ["a"], "n")) == []


def test_top_n_does_not_exceed_limit_on_ties(spark):
    scores_df = frame(
        spark,
        "team string, id int, score int",
        [("a", 1, 5), ("a", 2, 5), ("a", 3, 5), ("b", 4, 1)],
    )
    order_by = [desc("score"), "id"]
    flagged_df = flag_top(scores_df, order_by, 2, ["id"], "top")
    assert rows(flagged_df, "id", "top") == [
        (1, True),
        (2, True),
        (3, False),
        (4, False),
    ]
    assert rows(top_per_group(scores_df, ["team"], order_by, 2), "id", "rank_no") == [
        (1, 1),
        (2, 2),
        (4, 1),
    ]


def test_first_per_key_sorts_nulls_and_nan_last_and_strings_by_code_point(spark):
    versions = [
        (1, NAN, "a"),
        (1, 7.0, "z"),
        (1, None, "A"),
        (2, NAN, "\U0001f600"),
        (2, None, "Ａ"),
        (None, 0.0, ""),
    ]
    deduped_df = first_per_key(
        frame(spark, "key int, time double, text string", versions),
        "key",
        copies=F.count("*"),
    )
    assert rows(deduped_df) == [(1, 7.0, "z", 3), (2, None, "Ａ", 2)]


@pytest.mark.parametrize(
    "many_repeats", [False, True], ids=["few repeats", "too many for the filter"]
)
def test_deduplication_is_unaffected_by_bloom_filter_saturation(
    spark, monkeypatch, many_repeats
):
    if many_repeats:
        monkeypatch.setattr(bloom, "_bits", lambda _: lit(-1).cast("long"))
    versions = [{"transactiondt": 5, "batch_no": 2}] * 50 + [
        {"transactiondt": 5, "c1": 1.0},
        {"transactiondt": None},
    ]
    overrides = [
        {"c1": NAN},
        {"transactionid": None},
        *({"transactionid": 7, **version} for version in versions),
    ]
    deduped_df = dedupe_transactions(raw(spark, "card_transactions", overrides))
    assert rows(deduped_df, "transactionid", "batch_no", "c1", "copies") == [
        (1, 1, None, 1),
        (7, 1, 1.0, 52),
    ]
