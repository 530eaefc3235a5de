"""Exact top-k search by inner product, with MaxScore pruning (Turtle and Flood, 1995) over a sharded inverted index.

A vector is a row with an `id` and equal-length integer arrays `terms` and `weights`. Weights may be negative.
`quantize_embeddings` converts dense embeddings to this format.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    desc,
    exists,
    explode,
    floor,
    forall,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
)

from tallyhouse.llm import arrays
from tallyhouse.operators.ranking import top_per_group
from tallyhouse.session import materialize_with_metrics, distribute_library

_LONG = np.iinfo(np.int64)


@dataclass(frozen=True)
class Sharding:
    """Target numbers of document postings and query terms per task. These settings do not affect results.

    Each shard is searched in windows that start at `first_window` documents and grow by a factor of 8. The small early
    windows establish a score threshold for each query, which prunes most of the work in the larger ones.
    """

    postings_per_shard: int = 500_000
    terms_per_query_block: int = 500_000
    first_window: int = 1024


def quantize_embeddings(
    embeddings: DataFrame, id_column: str, vector_column: str, scale: int = 1024
) -> DataFrame:
    """Quantize dense vectors, using each dimension index as a term and floor(scale * x) as its weight.

    Null vectors and vectors with a null or non-finite component are dropped.
    """
    vector = col(vector_column).cast("array<double>")
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    return embeddings.filter(is_finite).select(
        col(id_column).alias("id"),
        transform(vector, lambda _, position: position).alias("terms"),
        transform(vector, lambda x: floor(x * scale)).alias("weights"),
    )


def top_k(
    queries: DataFrame,
    documents: DataFrame,
    k: int = 10,
    *,
    skip_own_id: bool = False,
    sharding: Sharding = Sharding(),
) -> DataFrame:
    """Return up to `k` top-scoring documents per query, as `query_id`, 1-based `rank`, `id` and `score`.

    Ties are broken by ascending id. Zero and negative scores are included, so an empty vector matches every vector
    with score 0. Weights of duplicate terms are summed, and scores are clipped to the int64 range. Rows with a null
    id, term or weight, or with null or mismatched arrays, are dropped. Rows are deduplicated by id, keeping the first
    when ordered by terms and weights. Other columns are ignored.

    Every query block is cogrouped with every shard. Only each pair's top `k` hits per query are shuffled and merged.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        hits = np.concatenate(
            [
                np.empty((3, 0), np.int64),
                *_search_shard(block, shard, k, skip_own_id, sharding),
            ],
            1,
        )
        return pa.table(dict(zip(("query_id", "id", "score"), hits)))

    distribute_library(queries.sparkSession)
    blocks, block_count = _assign_partitions(
        queries, "block", sharding.terms_per_query_block
    )
    shards, shard_count = _assign_partitions(
        documents, "shard", sharding.postings_per_shard
    )
    blocks = blocks.withColumn("shard", explode(sequence(lit(0), lit(shard_count - 1))))
    shards = shards.withColumn("block", explode(sequence(lit(0), lit(block_count - 1))))
    cogrouped = blocks.groupBy("block", "shard").cogroup(
        shards.groupBy("block", "shard")
    )
    hits = cogrouped.applyInArrow(search, "query_id long, id long, score long")
    merged = top_per_group(hits, ["query_id"], [desc("score"), "id"], k, "rank")
    return merged.select("query_id", "rank", "id", "score")


def _assign_partitions(
    vectors: DataFrame, output_column: str, weights_per_partition: int
) -> tuple[DataFrame, int]:
    """Return the valid, deduplicated vectors with a hash partition id in `output_column`, and the partition count."""
    terms, weights = (
        col(column).cast("array<long>").alias(column) for column in ("terms", "weights")
    )
    is_valid = (F.size(terms) == F.size(weights)) & ~exists(
        concat(terms, weights), isnull
    )
    valid_df = vectors.filter(isnotnull("id") & is_valid)
    deduped_df = valid_df.groupBy(col("id").cast("long").alias("id")).agg(
        F.min(struct(terms, weights)).alias("vector")
    )
    df, metrics = materialize_with_metrics(
        deduped_df.select("id", "vector.*"), weights=F.sum(F.size("terms") + 1)
    )
    partition_count = (metrics["weights"] or 0) // weights_per_partition + 1
    return (
        df.withColumn(
            output_column, pmod(xxhash64("id"), lit(partition_count)).cast("int")
        ),
        partition_count,
    )


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, skip_own_id: bool, sharding: Sharding
) -> Iterator[np.ndarray]:
    """Yield each query's top `k` hits in the shard as a (3, n) array of query ids, document ids and scores."""
    query_ids, offsets, terms, weights = _flatten_vectors(block)
    shard = shard.sort_by("id")
    # Fall back to arbitrary-precision Python integers if a sum could overflow int64.
    dtype = (
        np.int64
        if _largest_norm(block) * _largest_norm(shard) < _LONG.max / 2
        else object
    )

    windows = []
    start = 0
    size = sharding.first_window
    while start < len(shard):
        windows.append(_Window(shard[start : start + size], dtype))
        start, size = start + size, 8 * size

    for query_id, (start, end) in zip(query_ids, pairwise(offsets)):
        top_hits = np.empty((2, 0), np.int64)
        for window in windows:
            # Later windows have larger ids and lose ties, so they must strictly exceed the current k-th score.
            min_score = (
                int(top_hits[1, -1]) + 1 if top_hits.shape[1] == k else -math.inf
            )
            hits = window.competitive(
                terms[start:end], weights[start:end].astype(dtype), min_score
            )
            top_hits = np.concatenate(
                [top_hits, hits[:, hits[0] != query_id] if skip_own_id else hits],
                axis=1,
            )
            top_hits = top_hits[:, np.argsort(~top_hits[1], kind="stable")[:k]]
        yield np.vstack([np.full(top_hits.shape[1], query_id), top_hits])


class _Window:
    """Inverted index over a contiguous range of documents, with each posting list's minimum and maximum weight."""

    def __init__(self, documents: pa.Table, dtype: type) -> None:
        self.ids, offsets, terms, weights = _flatten_vectors(documents)
        order = np.argsort(terms, kind="stable")
        terms = terms[order]
        rows = arrays.segment_ids(offsets)[order]
        run_starts = np.flatnonzero(arrays.run_starts(terms, rows))
        self.rows = rows[run_starts]
        self.weights = np.add.reduceat(weights[order].astype(dtype), run_starts)
        self.terms, self.starts = np.unique(terms[run_starts], return_index=True)
        self.ends = np.append(self.starts[1:], len(run_starts))
        self.least, self.greatest = (
            ufunc.reduceat(self.weights, self.starts)
            for ufunc in (np.minimum, np.maximum)
        )

    def competitive(
        self, terms: np.ndarray, weights: np.ndarray, needed: float
    ) -> np.ndarray:
        """Return a (2, n) array of ids and scores for the documents that score at least `needed`.

        The lowest-impact terms, whose upper bounds sum to less than this threshold, are non-essential: no document can
        qualify on them alone. Only essential posting lists are scanned in full. Non-essential lists are then probed in
        descending order of upper bound, for the candidates that can still reach the threshold.
        """
        list_ids = np.searchsorted(self.terms, terms)
        is_indexed = np.searchsorted(self.terms, terms, side="right") > list_ids
        list_ids = list_ids[is_indexed]
        weights = weights[is_indexed]
        upper_bounds = np.maximum(
            np.maximum(
                weights * self.least[list_ids], weights * self.greatest[list_ids]
            ),
            0,
        )
        columns = upper_bounds, weights, self.starts[list_ids], self.ends[list_ids]
        terms_by_bound = sorted(zip(*(column.tolist() for column in columns)))
        cumulative_bounds = [
            total
            for total in accumulate(term[0] for term in terms_by_bound)
            if total < needed
        ]

        scores = np.zeros(len(self.ids), self.weights.dtype)
        for _, weight, start, end in terms_by_bound[len(cumulative_bounds) :]:
            scores[self.rows[start:end]] += weight * self.weights[start:end]

        rows = np.arange(len(self.ids))
        for remaining_bound, (_, weight, start, end) in reversed(
            list(zip(cumulative_bounds, terms_by_bound))
        ):
            candidates = np.flatnonzero(scores >= needed - remaining_bound)
            rows = rows[candidates]
            scores = scores[candidates]
            if not len(rows):
                break
            positions = start + np.searchsorted(self.rows[start : end - 1], rows)
            scores += weight * self.weights[positions] * (self.rows[positions] == rows)

        candidates = np.flatnonzero(scores >= needed)
        return np.stack(
            [
                self.ids[rows[candidates]],
                scores[candidates].clip(_LONG.min, _LONG.max).astype(np.int64),
            ]
        )


def _largest_norm(vectors: pa.Table) -> float:
    _, offsets, _, weights = _flatten_vectors(vectors)
    return arrays.segment_sums(np.abs(weights.astype(float)), offsets).max(initial=1)


def _flatten_vectors(
    vectors: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the vector ids, followed by the offsets, terms and weights in CSR layout."""
    terms = vectors["terms"].combine_chunks()
    weights = vectors["weights"].combine_chunks()
    offsets = arrays.lengths_to_offsets(terms.value_lengths().to_numpy())
    return (
        vectors["id"].to_numpy(),
        offsets,
        terms.flatten().to_numpy(),
        weights.flatten().to_numpy(),
    )
