"""Test line deduplication against a Python reference, with both broadcast and sharded indexes."""

import random
from collections import defaultdict

import pytest

from tallyhouse.llm import queries, queries_sql
from tallyhouse.llm.line_dedup import LineDedupSettings, drop_repeated_lines
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import (
    assert_matches_sql,
    get_data_dir,
    frame,
    get_physical_plan,
    rows,
)

parametrize_dedup_plans = pytest.mark.parametrize(
    "settings",
    [
        LineDedupSettings(slots_per_shard=20),
        LineDedupSettings(
            slots_per_shard=20, probes_per_task=100, max_broadcast_bytes=-1
        ),
    ],
    ids=["broadcast", "sharded"],
)


def brute_force_line_dedup(docs):
    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if len(normalize(line)) < 20
            or len(doc_ids_by_line[normalize(line)]) < 3
            or doc_id == max(doc_ids_by_line[normalize(line)])
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@parametrize_dedup_plans
def test_line_dedup_matches_brute_force(spark, settings):
    rng = random.Random(4)
    line_pool = [f"Line number {number} of the pool" for number in range(150)] + [
        "é" * 19,
        "é" * 20,
        "É" * 20,
        "",
        " ",
    ]
    formatters = [str, str.upper, " \t{}\r".format, "{}\xa0".format]
    texts = [
        "\n".join(
            rng.choice(formatters)(line)
            for line in ["A line of most documents", *rng.choices(line_pool, k=5)]
        )
        for _ in range(200)
    ]
    texts += [
        *EDGE_CASE_TEXTS * 3,
        "twice in each of two documents\n" * 2,
        "twice in each of two documents\n" * 2,
    ]
    docs = with_conflicting_columns(
        documents(spark, texts), "n_lines", "n_dropped", "holder", "line_numbers"
    )
    deduped_df = drop_repeated_lines(docs, settings)
    assert rows(deduped_df, "doc_id", "text", "n_lines", "n_dropped") == list(
        brute_force_line_dedup(list(enumerate(texts)))
    )
    assert sorted(deduped_df.columns) == sorted(docs.columns)


@parametrize_dedup_plans
def test_handles_duplicate_rows_null_ids_and_empty_input(spark, settings):
    line = "a line that is long enough"
    docs = frame(
        spark,
        "doc_id long, text string",
        [(None, line), (1, f"x\n{line}"), (1, line), (2, line), (2, line)],
    )
    expected = [(None, ""), (1, ""), (1, "x"), (2, line), (2, line)]
    assert rows(drop_repeated_lines(docs, settings), "doc_id", "text") == expected
    assert drop_repeated_lines(docs.limit(0), settings).count() == 0


def test_small_index_avoids_document_shuffle(spark):
    assert "Exchange" not in get_physical_plan(
        drop_repeated_lines(documents(spark, ["a line that is long enough"] * 3))
    )


def test_boilerplate_removal_query_matches_sql(spark):
    data_dir = get_data_dir("sf0.01")
    assert_matches_sql(
        queries.boilerplate_removal(spark, data_dir),
        queries_sql.BOILERPLATE_REMOVAL,
        data_dir,
    )
