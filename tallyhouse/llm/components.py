"""Distributed connected components, using contraction within shards and pointer jumping across them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_if,
    isnotnull,
    lit,
    pmod,
    xxhash64,
)

from tallyhouse.llm import arrays
from tallyhouse.operators.joins import skew_safe_join
from tallyhouse.session import (
    materialize_with_metrics,
    make_scratch_path,
    distribute_library,
)

_STAR_SCHEMA = "doc_id long, component_id long, unsettled boolean"


def connected_components(
    links: DataFrame, edges_per_shard: int = 1_000_000
) -> DataFrame:
    """Map each non-root `doc_id` in a two-column edge list to its `component_id`, the smallest id in its component.

    A task never holds much more than `edges_per_shard` edges, regardless of component size. Each task first contracts
    its own input, so even a heavily skewed id emits only one edge per task. The number of iterations is logarithmic in
    the longest chain, and each iteration is persisted to the shared scratch directory.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in arrays.iter_tables(batches, edges_per_shard):
            yield from _contract(table).to_batches()

    distribute_library(links.sparkSession)
    metric_exprs = {"links": count("*"), "unsettled": count_if("unsettled")}
    edges = links.toDF("doc_id", "component_id").withColumn("unsettled", lit(True))
    stars, metrics = materialize_with_metrics(
        edges.mapInArrow(contract_partition, _STAR_SCHEMA), **metric_exprs
    )
    while True:
        num_shards = metrics["links"] // edges_per_shard + 1
        shards = stars.groupBy(pmod(xxhash64("doc_id"), lit(num_shards)))
        stars, metrics = materialize_with_metrics(
            shards.applyInArrow(_contract, _STAR_SCHEMA), **metric_exprs
        )
        if num_shards == 1 or not metrics["unsettled"]:
            return stars.drop("unsettled")
        stars = _jump_pointers(stars)


def with_component(
    df: DataFrame,
    components: DataFrame,
    join_key: str = "doc_id",
    name: str = "component_id",
) -> DataFrame:
    """Add the component id of `join_key` as column `name`. Ids not in `components` default to their own id."""
    return df.join(components.toDF(join_key, name), join_key, "left").withColumn(
        name, coalesce(name, join_key)
    )


def _jump_pointers(stars: DataFrame) -> DataFrame:
    """Redirect each edge to its target's smallest parent, if the target has one.

    The result is written to Parquet and read back, because a checkpoint would keep the plan's size estimate, which
    is squared on every iteration.
    """
    parents = (
        stars.groupBy("doc_id")
        .agg(F.min("component_id"))
        .toDF("component_id", "onward")
    )
    redirected_df = skew_safe_join(stars, parents, ["component_id"], "left").select(
        "doc_id",
        coalesce("onward", "component_id").alias("component_id"),
        isnotnull("onward").alias("unsettled"),
    )
    scratch_path = make_scratch_path(stars.sparkSession, "links")
    redirected_df.write.parquet(scratch_path)
    return stars.sparkSession.read.schema(_STAR_SCHEMA).parquet(scratch_path)


def _contract(links: pa.Table) -> pa.Table:
    """Contract each local component into a star rooted at its smallest id.

    The output is flagged `unsettled` if any input edge was already flagged or did not point to its root.
    """
    ids, edges = np.unique(
        np.stack([links["doc_id"].to_numpy(), links["component_id"].to_numpy()]),
        return_inverse=True,
    )
    roots = np.arange(len(ids))
    while (roots[edges[0]] != roots[edges[1]]).any():
        np.minimum.at(roots, roots[edges].max(axis=0), roots[edges].min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    changed = links["unsettled"].to_numpy().any() or (roots[edges[0]] != edges[1]).any()
    non_roots = np.flatnonzero(roots != np.arange(len(ids)))
    return pa.table(
        {
            "doc_id": ids[non_roots],
            "component_id": ids[roots[non_roots]],
            "unsettled": np.full(len(non_roots), changed),
        }
    )
