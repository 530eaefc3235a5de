"""Test the feature table, categorical encoding and stratified split."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, desc, when

from tallyhouse.ml.features import (
    CategoryCodes,
    build_feature_table,
    labelled_transactions,
)
from tallyhouse.ml.split import Split
from tests.support import INF, raw, rows


def test_category_codes_follow_sorted_values_of_valid_rows(spark):
    valid_rows = [
        {"card4": "visa", "c1": INF},
        {"card4": None},
        {"card4": "Visa", "transactionamt": -5.0},
    ]
    rejected_rows = [
        {"card4": "amex", "isfraud": 2},
        {"card4": "amex", "transactionid": 1, "batch_no": 2},
    ]
    features, encoder = build_feature_table(
        labelled_transactions(
            raw(spark, "card_transactions", valid_rows + rejected_rows)
        )
    )
    assert rows(features, "transactionid", "card4", "transactionamt", "c1") == [
        (1, 2, 10.0, -999.0),
        (2, 1, 10.0, -999.0),
        (3, 0, -5.0, -999.0),
    ]
    assert rows(
        encoder.encode(raw(spark, "card_transactions", rejected_rows[:1])),
        "card4",
        "card6",
    ) == [(-999, 0)]


def test_high_cardinality_category_is_encoded_with_join(spark):
    transactions = raw(
        spark, "card_transactions", [{"productcd": f"p{i:03d}"} for i in range(1, 301)]
    )
    encoded_df = CategoryCodes.fit(transactions.filter("transactionid < 300")).encode(
        transactions
    )
    assert encoded_df.columns == transactions.columns
    assert rows(encoded_df, "transactionid", "productcd") == [
        *((i, i - 1) for i in range(1, 300)),
        (300, -999),
    ]


@pytest.mark.parametrize(
    ("others", "frauds"), [(0, 0), (7, 2), (3, 0), (100_003, 5_008)]
)
def test_stratified_split_has_exact_counts_per_class(spark, others, frauds):
    labelled_df = spark.range(others + frauds).withColumn(
        "label", (col("id") < frauds).cast("int")
    )
    split = Split.fit(labelled_df, "id", "label")
    split_col = when(split.is_validation(), "validation").otherwise(split.part())
    split_sizes = Counter(
        {
            (label, name): count
            for label, name, count in labelled_df.groupBy("label", split_col)
            .count()
            .collect()
        }
    )
    for label, class_size in enumerate([others, frauds]):
        assert split_sizes[label, "test"] == round(class_size / 5)
        assert split_sizes[label, "validation"] == round(
            (class_size - round(class_size / 5)) / 5
        )
        assert split_sizes[label, "train"] + split_sizes[
            label, "validation"
        ] == split.train_rows(label)


def test_split_depends_on_seed_but_not_partitioning(spark):
    labelled_df = spark.range(500).withColumn("label", col("id") % 2)
    split = Split.fit(labelled_df, "id", "label")
    assert (
        Split.fit(labelled_df.orderBy(desc("id")).repartition(3), "id", "label")
        == split
    )
    reseeded_split = Split.fit(labelled_df, "id", "label", seed=1)
    assert rows(labelled_df.filter(split.is_test())) != rows(
        labelled_df.filter(reseeded_split.is_test())
    )
