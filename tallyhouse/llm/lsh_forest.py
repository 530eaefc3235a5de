"""An LSH forest over MinHash signatures (Bawa, Condie and Ganesan, WWW 2005), stored as sorted keys.

Each tree takes its key from a different offset in the signature. Sorting by key makes the documents with the longest
common prefixes adjacent, like the leaves of a prefix tree. A bucket is a run of keys that share their first
`min_depth` labels. Sparse buckets are searched at that depth. Dense buckets are split on longer prefixes until each
leaf has at most `leaf_size` entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    lit,
    posexplode,
    substring,
    xxhash64,
)

from tallyhouse.llm import arrays
from tallyhouse.llm.texts import arrow_schema, record_batch
from tallyhouse.session import distribute_library

_LABEL = np.dtype("<u2")
_NEIGHBOUR_SCHEMA = "doc_id long, other_id long, depth long, crowd long"


@dataclass(frozen=True)
class ForestSettings:
    """LSH forest parameters.

    Sets with Jaccard similarity s share no bucket with probability (1 - s^min_depth)^trees: by default 5e-8 at
    s = 0.8, and 1e-15 at 0.9. The other settings affect only performance.
    """

    trees: int = 32
    min_depth: int = 4
    max_depth: int = 10
    leaf_size: int = 8
    entries_per_block: int = 250_000

    def __post_init__(self) -> None:
        if not 1 <= self.min_depth <= self.max_depth <= self.trees * self.min_depth:
            raise ValueError("max_depth must lie from min_depth to trees * min_depth")

    def signatures(self, elements: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Compute the MinHash signature of each set of well-mixed 64-bit elements, with `min_depth` labels per tree."""
        multipliers = (
            arrays.mix64(np.arange(self.trees * self.min_depth)).astype(np.uint32) | 1
        )
        non_empty = np.flatnonzero(np.diff(offsets))
        values = elements.astype(np.uint32)
        permuted = np.empty_like(values)
        labels = np.zeros((len(offsets) - 1, len(multipliers)), _LABEL)
        for i, multiplier in enumerate(multipliers):
            labels[non_empty, i] = np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), offsets[non_empty]
            )
        return arrays.pack(labels.ravel(), np.arange(len(offsets)) * len(multipliers))

    def neighbours(self, signatures: DataFrame, min_percent: int) -> DataFrame:
        """Find candidate pairs among rows of `doc_id`, `size` and `signature`.

        Returns `doc_id`, `other_id`, their common prefix length `depth`, and `crowd`. Rows with a null `crowd` cover a
        sparse bucket exhaustively. Each entry of a dense bucket instead yields exactly one row, with the bucket id in
        `crowd`, and the caller must search that bucket further. `other_id` is null if the neighbour's size alone rules
        out a similarity of `min_percent`.

        Keys are range-partitioned, so a very large bucket is spread over many tasks. A bucket that may cross a block
        boundary is treated as dense.
        """
        schema = arrow_schema(_NEIGHBOUR_SCHEMA)

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in arrays.iter_tables(batches, self.entries_per_block):
                yield from (
                    record_batch(columns, schema)
                    for columns in self._search_block(block, min_percent)
                )

        trees = array(
            *(lit(tree.to_bytes(_LABEL.itemsize)) for tree in range(self.trees))
        )
        start = col("tree") * self.min_depth * _LABEL.itemsize + 1
        labels = substring(
            concat("signature", "signature"), start, self.max_depth * _LABEL.itemsize
        )
        entries = signatures.select(
            "*", posexplode(trees).alias("tree", "root")
        ).select(concat("root", labels).alias("key"), "doc_id", "size")
        # Break ties differently in each tree, so documents with equal keys get different neighbours in each.
        order = col("key"), xxhash64("key", "doc_id")
        distribute_library(signatures.sparkSession)
        return (
            entries.repartitionByRange(*order)
            .sortWithinPartitions(*order)
            .mapInArrow(search_partition, _NEIGHBOUR_SCHEMA)
        )

    def _search_block(self, entries: pa.Table, min_percent: int) -> Iterator[tuple]:
        keys = arrays.unpack(entries["key"], _LABEL)[0].reshape(len(entries), -1)
        ids = entries["doc_id"].to_numpy()
        sizes = entries["size"].to_numpy()

        def common_depth(left_keys: np.ndarray, right_keys: np.ndarray) -> np.ndarray:
            return (
                np.logical_and.accumulate(left_keys == right_keys, axis=1).sum(axis=1)
                - 1
            )

        def passes_size_filter(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            return 100 * np.minimum(
                sizes[left], sizes[right]
            ) >= min_percent * np.maximum(sizes[left], sizes[right])

        prefix_lengths = np.append(-1, common_depth(keys[1:], keys[:-1]))
        bucket_start, bucket_size = _run_starts_and_sizes(
            prefix_lengths < self.min_depth
        )
        is_dense = (
            (bucket_size > self.leaf_size)
            | (bucket_start == 0)
            | (bucket_start == bucket_start[-1])
        )

        rows = np.flatnonzero(~is_dense)
        for distance in range(1, self.leaf_size):
            rows = rows[rows - distance >= bucket_start[rows]]
            hits = rows[passes_size_filter(rows, rows - distance)]
            yield ids[hits], ids[hits - distance], common_depth(
                keys[hits], keys[hits - distance]
            ), pa.nulls(len(hits))

        rows = np.flatnonzero(is_dense)
        leaf_start = rows[self._leaf_starts(prefix_lengths[rows])]
        other_rows = np.where(leaf_start == rows, rows - 1, leaf_start)
        is_unmatched = (bucket_start[rows] == rows) | ~passes_size_filter(
            rows, other_rows
        )
        prefixes = arrays.mix64(
            keys[rows, : self.min_depth + 1].astype(np.uint64).ravel()
        )
        bucket_ids = arrays.window_hashes(prefixes, self.min_depth + 1)[
            :: self.min_depth + 1
        ].astype(np.int64)
        yield ids[rows], pa.array(ids[other_rows], mask=is_unmatched), common_depth(
            keys[rows], keys[other_rows]
        ), bucket_ids

    def _leaf_starts(self, prefix_lengths: np.ndarray) -> np.ndarray:
        """Split oversized runs on longer prefixes and return the start index of each entry's leaf."""
        boundaries = prefix_lengths < self.min_depth
        for depth in range(self.min_depth + 1, self.max_depth + 1):
            boundaries |= (prefix_lengths < depth) & (
                _run_starts_and_sizes(boundaries)[1] > self.leaf_size
            )
        indices = np.arange(len(prefix_lengths))
        return (
            indices - (indices - _run_starts_and_sizes(boundaries)[0]) % self.leaf_size
        )


def _run_starts_and_sizes(boundaries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and size of each element's run, given a boolean mask of run starts."""
    starts = np.flatnonzero(boundaries)
    sizes = np.diff(starts, append=len(boundaries))
    return np.repeat(starts, sizes), np.repeat(sizes, sizes)
