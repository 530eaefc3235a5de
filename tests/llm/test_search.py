"""Test MaxScore top-k search against brute-force scoring of all query-document pairs."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import queries, queries_sql, search
from tests.llm.support import with_conflicting_columns
from tests.support import INF, NAN, assert_matches_sql, get_data_dir, frame, rows

VECTOR_SCHEMA = "id long, terms array<long>, weights array<long>"


def brute_force_top_k(query_vectors, doc_vectors, k):
    for query_id, query_terms, query_weights in query_vectors:
        scores = []
        for doc_id, terms, weights in doc_vectors:
            term_weights = Counter()
            for term, weight in zip(terms, weights):
                term_weights[term] += weight
            scores.append(
                (
                    -sum(
                        weight * term_weights[term]
                        for term, weight in zip(query_terms, query_weights)
                    ),
                    doc_id,
                )
            )
        yield from (
            (query_id, rank, doc_id, -score)
            for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)
        )


@pytest.mark.parametrize(
    "weights",
    [range(1, 200), range(-2, 3), range(-9, 0)],
    ids=["positive", "tied", "negative"],
)
def test_sparse_search_is_exact_across_windows_shards_and_blocks(spark, weights):
    rng = random.Random(3)

    def make_vector(vector_id, weight_choices):
        size = rng.randint(0, 8)
        return (
            vector_id,
            rng.choices(range(30), k=size),
            rng.choices(weight_choices, k=size),
        )

    doc_vectors = [make_vector(doc_id, weights) for doc_id in range(-50, 900)]
    query_vectors = [make_vector(query_id, range(-3, 9)) for query_id in range(40)] + [
        (40, [777], [1])
    ]
    input_dfs = frame(spark, VECTOR_SCHEMA, query_vectors), with_conflicting_columns(
        frame(spark, VECTOR_SCHEMA, doc_vectors), "score", "block"
    )
    top_k_df = search.top_k(
        *input_dfs, 5, sharding=search.Sharding(1500, 100, first_window=4)
    )
    assert rows(top_k_df) == list(brute_force_top_k(query_vectors, doc_vectors, 5))


def test_non_essential_posting_lists_are_probed_only_for_competitive_documents():
    class CountingWeights(np.ndarray):
        reads = 0

        def __getitem__(self, indices):
            values = np.asarray(self)[indices]
            CountingWeights.reads += values.size
            return values

    doc_vectors = [
        {"id": i, "terms": [0, 1 + i % 100], "weights": [1 + i % 3, 50]}
        for i in range(1000)
    ]
    window = search._Window(pa.Table.from_pylist(doc_vectors), np.int64)
    window.weights = window.weights.view(CountingWeights)
    ids, scores = window.competitive(np.array([0, 1]), np.array([1, 1]), needed=53)
    assert (ids.tolist(), scores.tolist()) == ([200, 500, 800], [53] * 3)
    assert CountingWeights.reads == 20


def test_handles_edge_case_embeddings(spark):
    records = [
        (0, [1.0, -0.0001]),
        (1, None),
        (2, [1.0, None]),
        (3, [NAN, 1.0]),
        (4, [-INF, 1.0]),
        (None, [1.0, 1.0]),
    ]
    records += [
        (5, []),
        (6, [0.5]),
        (6, [0.5]),
        (7, [-0.5, 1.0, 9.0]),
        (8, [1e30, 0.0]),
        (9, [2.0**40, 2.0**-10]),
    ]
    vectors = search.quantize_embeddings(
        frame(spark, "vec_id long, embedding array<float>", records),
        "vec_id",
        "embedding",
    )
    top_k_df = search.top_k(vectors.filter("id = 0"), vectors, skip_own_id=True)
    expected = [
        (1, 8, 2**63 - 1),
        (2, 9, 2**60 - 1),
        (3, 6, 524288),
        (4, 5, 0),
        (5, 7, -525312),
    ]
    assert rows(top_k_df, "rank", "id", "score") == expected
    assert (
        search.top_k(vectors, vectors.limit(0)).count()
        == search.top_k(vectors.limit(0), vectors).count()
        == 0
    )


def test_documents_without_terms_score_zero(spark):
    top_k_df = search.top_k(
        frame(spark, VECTOR_SCHEMA, [(0, [1], [1])]),
        frame(spark, VECTOR_SCHEMA, [(2, [], []), (1, [], [])]),
    )
    assert rows(top_k_df) == [(0, 1, 1, 0), (0, 2, 2, 0)]


def test_nearest_vectors_query_matches_sql(spark):
    data_dir = get_data_dir("sf0.01")
    assert_matches_sql(
        queries.find_nearest_vectors(spark, data_dir),
        queries_sql.NEAREST_VECTORS,
        data_dir,
    )
