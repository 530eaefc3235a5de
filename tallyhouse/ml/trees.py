"""Score boosted decision trees as Spark columns, producing log-odds and exact Shapley attributions.

The trees are stored as a table with one row per tree (see `schemas.MODEL_TREES`) and evaluated in Arrow UDFs. With
nested CASE expressions, even forty trees generate a method too large for the JVM to compile.
"""

from __future__ import annotations

import hashlib
import math
import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, lru_cache, reduce
from operator import or_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, size

from tallyhouse.errors import ModelError

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The full model is serialized to every task. 500 trees of depth 6 have 63,500 nodes; this limit is about 100 MB.
MAX_NODES = 2_000_000

# Maximum predicate results cached per batch. Trees evaluate the same few split predicates repeatedly.
_REMEMBERED_ANSWERS = 1024
# Leaves share a contribution table if together they depend on at most this many predicates: four leaves at depth 6.
_QUESTIONS_PER_TABLE = 7


class Node(NamedTuple):
    """A tree node. Splits route values under `threshold` to `below` and the rest to `above`; leaves have no feature."""

    feature: int | None
    threshold: float | None
    below: int | None
    above: int | None
    value: float | None
    cover: float


class PathCondition(NamedTuple):
    """The bounds a decision path places on one feature, and the fraction of training weight that satisfied them."""

    low: float = -math.inf
    high: float = math.inf
    share: float = 1.0


Tree = Sequence[Node]
DecisionPath = dict[int, PathCondition]
# (feature index, low, high), representing low <= value < high.
SplitPredicate = tuple[int, float, float]


@dataclass(frozen=True)
class TreeEnsemble:
    """A tree ensemble over numeric, non-null feature columns. A row's log-odds are the sum of its leaf values."""

    features: Sequence[str]
    trees: Sequence[Tree]

    @classmethod
    def from_table(cls, table: DataFrame, features: Sequence[str]) -> TreeEnsemble:
        """Load a table of trees, after checking that it is neither empty nor too large to send to every task."""
        node_count = table.agg(F.sum(size("nodes"))).first()[0]
        if not node_count:
            raise ModelError("The model has no trees")
        if node_count > MAX_NODES:
            raise ModelError(
                f"The model has {node_count:,} nodes; at most {MAX_NODES:,} are supported"
            )

        def parse_node(node: Row) -> Node:
            if node.feature not in (None, *features):
                raise ModelError(f"The model uses the unknown feature {node.feature!r}")
            feature = None if node.feature is None else features.index(node.feature)
            return Node(
                feature,
                node.threshold,
                node.lt_node,
                node.ge_node,
                node.leaf_value,
                node.cover,
            )

        sorted_trees = sorted(table.collect(), key=lambda tree: tree.tree_id)
        return cls(
            tuple(features),
            [list(map(parse_node, tree.nodes)) for tree in sorted_trees],
        )

    def as_rows(self) -> list[tuple[int, list[tuple]]]:
        """Serialize the trees to rows in the format that `from_table` reads."""
        feature_names = dict(enumerate(self.features))
        return [
            (
                tree_id,
                [
                    (node_id, feature_names.get(node.feature), *node[1:])
                    for node_id, node in enumerate(tree)
                ],
            )
            for tree_id, tree in enumerate(self.trees)
        ]

    @property
    def fingerprint(self) -> str:
        """A short content hash of the trees."""
        return hashlib.sha256(
            repr([list(map(tuple, tree)) for tree in self.trees]).encode()
        ).hexdigest()[:12]

    @property
    def base_value(self) -> float:
        """The expected log-odds when no feature values are known."""
        return sum(
            value * math.prod(condition.share for condition in path.values())
            for tree in self.trees
            for value, path in _iter_leaf_paths(tree, 0, {})
        )

    def log_odds(self) -> Column:
        """Return each row's predicted log-odds."""
        trees = self.trees
        return self._apply(
            lambda rows: sum(_predict_leaf_values(trees, rows)), "double"
        )

    def running_log_odds(self, start: int, stop: int) -> Column:
        """Return an array of each row's cumulative log-odds after each tree from `start + 1` through `stop`."""
        prior_trees = self.trees[:start]
        staged_trees = self.trees[start:stop]

        def predict_staged(rows: np.ndarray) -> np.ndarray:
            base_margin = sum(
                _predict_leaf_values(prior_trees, rows), np.zeros(rows.shape[1])
            )
            return np.cumsum(
                [base_margin, *_predict_leaf_values(staged_trees, rows)], axis=0
            )[1:]

        return self._apply(predict_staged, "array<double>")

    def attributions(self) -> Column:
        """Return each row's Shapley values as an array in feature order. With `base_value` they sum to its log-odds."""
        tables = [
            _build_contribution_table(group)
            for tree in self.trees
            for group in _group_leaves(tree)
        ]

        def compute_attributions(rows: np.ndarray) -> np.ndarray:
            shap_values = np.zeros_like(rows)

            @lru_cache(_REMEMBERED_ANSWERS)
            def evaluate_predicate(feature: int, low: float, high: float) -> np.ndarray:
                return ((rows[feature] >= low) & (rows[feature] < high)).astype(
                    np.uint16
                )

            for predicates, contributions in tables:
                pattern = np.zeros(rows.shape[1], np.uint16)
                for predicate in reversed(predicates):
                    pattern += pattern
                    pattern += evaluate_predicate(*predicate)
                pattern = pattern.astype(np.intp)
                for feature, lookup in contributions.items():
                    shap_values[feature] += lookup.take(pattern)
            return shap_values

        return self._apply(compute_attributions, "array<double>")

    def _apply(
        self, batch_fn: Callable[[np.ndarray], np.ndarray], result_type: str
    ) -> Column:
        """Apply `batch_fn` to batches shaped (feature, row). A two-dimensional result becomes one array per row."""

        def process_batch(*columns: pa.Array) -> pa.Array:
            result = batch_fn(
                np.stack([column.to_numpy(zero_copy_only=False) for column in columns])
            )
            if result.ndim == 1:
                return pa.array(result)
            return pa.ListArray.from_arrays(
                np.arange(0, result.size + 1, len(result), np.int32), result.T.ravel()
            )

        return arrow_udf(process_batch, result_type)(
            *(col(name).cast("double") for name in self.features)
        )


def _predict_leaf_values(
    trees: Sequence[Tree], rows: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield each row's leaf value, one array per tree.

    Row sets are stored as integer bitmasks with one bit per row, so a split routes a whole batch in two operations.
    """
    row_count = rows.shape[1]
    byte_count = (row_count + 7) // 8

    @lru_cache(_REMEMBERED_ANSWERS)
    def get_below_mask(feature: int, threshold: float) -> int:
        return int.from_bytes(np.packbits(rows[feature] < threshold).tobytes())

    for tree in trees:
        leaf_values, leaf_masks, stack = [], [], [(tree[0], (1 << 8 * byte_count) - 1)]
        while stack:
            node, row_mask = stack.pop()
            if node.feature is None:
                leaf_values.append(node.value or 0.0)
                leaf_masks.append(row_mask)
            elif row_mask:
                below_mask = row_mask & get_below_mask(node.feature, node.threshold)
                stack += (tree[node.below], below_mask), (
                    tree[node.above],
                    row_mask ^ below_mask,
                )
        # Build each row's index into `leaf_values` one bit at a time.
        leaf_indices = np.zeros(row_count, np.min_scalar_type(len(leaf_values)))
        for bit in reversed(range((len(leaf_values) - 1).bit_length())):
            bit_plane = reduce(
                or_,
                [row_mask for i, row_mask in enumerate(leaf_masks) if i >> bit & 1],
                0,
            )
            leaf_indices += leaf_indices
            leaf_indices += np.unpackbits(
                np.frombuffer(bit_plane.to_bytes(byte_count), np.uint8), count=row_count
            )
        yield np.take(leaf_values, leaf_indices)


def _iter_leaf_paths(
    tree: Tree, node_id: int, path: dict[int, PathCondition]
) -> Iterator[tuple[float, dict[int, PathCondition]]]:
    """Yield the value and decision path (conditions keyed by feature) of each leaf under a node."""
    node = tree[node_id]
    if node.feature is None:
        yield node.value, path
        return
    low, high, fraction = path.get(node.feature, PathCondition())
    fraction /= tree[node.below].cover + tree[node.above].cover
    below = PathCondition(
        low, min(high, node.threshold), fraction * tree[node.below].cover
    )
    above = PathCondition(
        max(low, node.threshold), high, fraction * tree[node.above].cover
    )
    yield from _iter_leaf_paths(tree, node.below, {**path, node.feature: below})
    yield from _iter_leaf_paths(tree, node.above, {**path, node.feature: above})


def _get_path_splits(path: DecisionPath) -> set[SplitPredicate]:
    """Return the split predicates needed to evaluate every condition on a decision path."""
    lower_splits = {
        (feature, -math.inf, low)
        for feature, (low, _, _) in path.items()
        if low > -math.inf
    }
    return lower_splits | {
        (feature, -math.inf, high)
        for feature, (_, high, _) in path.items()
        if high < math.inf
    }


def _group_leaves(tree: Tree) -> Iterator[list[tuple[float, DecisionPath]]]:
    """Group adjacent leaves up to the per-table predicate limit. A leaf that exceeds the limit gets its own group."""
    group, splits = [], set()
    for value, path in _iter_leaf_paths(tree, 0, {}):
        if group and len(splits | _get_path_splits(path)) > _QUESTIONS_PER_TABLE:
            yield group
            group, splits = [], set()
        group.append((value, path))
        splits |= _get_path_splits(path)
    yield group


def _build_contribution_table(
    leaves: Sequence[tuple[float, DecisionPath]],
) -> tuple[list[SplitPredicate], dict[int, np.ndarray]]:
    """Return the leaves' predicates and each feature's contribution for every bit pattern of predicate outcomes."""
    splits = {split for _, path in leaves for split in _get_path_splits(path)}
    intervals = {
        (feature, low, high)
        for _, path in leaves
        for feature, (low, high, _) in path.items()
    }
    predicates = sorted(min(splits, intervals, key=len))
    patterns = np.arange(2 ** len(predicates))
    outcomes = {
        predicate: patterns >> bit & 1 for bit, predicate in enumerate(predicates)
    }

    def in_range(feature: int, low: float, high: float) -> np.ndarray:
        if (feature, low, high) in outcomes:
            return outcomes[feature, low, high]
        return outcomes.get((feature, -math.inf, high), 1) & ~outcomes.get(
            (feature, -math.inf, low), 0
        )

    contributions = {feature: np.zeros(len(patterns)) for feature, _, _ in intervals}
    for value, path in leaves:
        if path:
            masks = sum(
                in_range(feature, low, high) << bit
                for bit, (feature, (low, high, _)) in enumerate(path.items())
            )
            for feature, weights in zip(
                path,
                value
                * _shapley_weights([fraction for _, _, fraction in path.values()]),
            ):
                contributions[feature] += weights[masks]
    return predicates, contributions


@cache
def _gauss_legendre(point_count: int) -> tuple[np.ndarray, np.ndarray]:
    return np.polynomial.legendre.leggauss(point_count)


def _shapley_weights(cover_fractions: Sequence[float]) -> np.ndarray:
    """Compute a leaf's Shapley weights by feature (axis 0) and bit pattern of satisfied conditions (axis 1).

    A leaf's weight is a product of one factor per feature: 1 or 0 if the feature is known, otherwise its cover fraction.
    Its Shapley value is the integral of the partial derivative along the diagonal from no features known to all known
    (Owen, "Multilinear Extensions of Games", 1972). The integrand is polynomial, so Gauss-Legendre quadrature is exact.
    """
    fractions = np.array(cover_fractions)[:, None]
    satisfied = (
        np.arange(2 ** len(cover_fractions)) >> np.arange(len(cover_fractions))[:, None]
    ) & 1
    points, weights = _gauss_legendre((len(cover_fractions) + 1) // 2)
    factors = (
        fractions[..., None] + (satisfied - fractions)[..., None] * (points + 1) / 2
    )
    return (satisfied - fractions) * ((factors.prod(axis=0) / factors) @ (weights / 2))
