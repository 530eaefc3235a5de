"""Exact, deterministic stratified splitting without a global sort.

Within each class, rows are ordered by a seeded hash of their id: the first 20% form the test set, and the next 20% of
the remainder form the validation set. A few aggregation passes find the cutoff hash of each set. The split is then a
plain column expression that can be saved with a model and used later to identify its held-out rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, shiftright, when, xxhash64

from tallyhouse.functions.bands import map_values

SEED = 42
HOLDOUT_FRACTION = 0.2

# Each pass counts rows in 2^12 hash ranges per cutoff, so trillions of rows take four passes.
_BITS_PER_PASS = 12


@dataclass(frozen=True)
class Stratum:
    """Split sizes for one class. Each `*_end` is an inclusive cutoff hash, or None if the cutoff covers no rows."""

    label: int
    rows: int
    test_rows: int
    validation_rows: int
    test_end: int | None
    validation_end: int | None

    @property
    def train_rows(self) -> int:
        """The number of training rows, including validation rows."""
        return self.rows - self.test_rows


@dataclass(frozen=True)
class Split:
    """A stratified split into test, validation and fit sets. The last two make up the training set."""

    key: str
    label: str
    seed: int
    strata: Sequence[Stratum]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        key: str,
        label: str,
        fraction: float = HOLDOUT_FRACTION,
        seed: int = SEED,
    ) -> Split:
        """Compute the split cutoffs for `df`. `key` must be a unique integer column and `label` must be 0 or 1."""
        hashed_df = df.select(col(label).alias("label"), _hash(key, seed).alias("hash"))
        buckets = _collect_hash_ranges(hashed_df, 64 - _BITS_PER_PASS)
        sizes = {}
        for value in sorted({bucket.label for bucket in buckets}):
            n_rows = sum(bucket.rows for bucket in buckets if bucket.label == value)
            n_test = round(n_rows * fraction)
            sizes[value] = (n_rows, n_test, round((n_rows - n_test) * fraction))
        targets = [
            (value, rank)
            for value, (_, n_test, n_val) in sizes.items()
            for rank in (n_test, n_test + n_val)
        ]
        cutoffs = _find_hashes_at_ranks(
            hashed_df, buckets, [(value, rank) for value, rank in targets if rank > 0]
        )
        strata = [
            Stratum(
                value,
                n_rows,
                n_test,
                n_val,
                cutoffs.get((value, n_test)),
                cutoffs.get((value, n_test + n_val)),
            )
            for value, (n_rows, n_test, n_val) in sizes.items()
        ]
        return cls(key, label, seed, strata)

    @classmethod
    def from_dict(cls, data: Mapping) -> Split:
        """Deserialize a split from the output of `dataclasses.asdict`."""
        return cls(
            **{**data, "strata": [Stratum(**stratum) for stratum in data["strata"]]}
        )

    def is_test(self) -> Column:
        """Return whether each row is in the test set."""
        return self._up_to({stratum.label: stratum.test_end for stratum in self.strata})

    def is_validation(self) -> Column:
        """Return whether each row is in the validation set, the training rows used only for early stopping."""
        return (
            self._up_to(
                {stratum.label: stratum.validation_end for stratum in self.strata}
            )
            & ~self.is_test()
        )

    def part(self) -> Column:
        """Return each row's split name, either "train" or "test"."""
        return when(self.is_test(), "test").otherwise("train")

    def train_rows(self, label: int) -> int:
        """Return the number of training rows with the given label."""
        return sum(
            stratum.train_rows for stratum in self.strata if stratum.label == label
        )

    @property
    def validation_rows(self) -> int:
        """The number of validation rows across both classes."""
        return sum(stratum.validation_rows for stratum in self.strata)

    @property
    def fit_rows(self) -> int:
        """The number of rows used to fit the model, excluding test and validation rows."""
        return sum(stratum.train_rows for stratum in self.strata) - self.validation_rows

    @property
    def positive_weight(self) -> float:
        """The positive class weight that balances the two classes in the training set."""
        return self.train_rows(0) / max(self.train_rows(1), 1)

    def class_weight(self) -> Column:
        """Return each row's class weight: `positive_weight` for label 1, otherwise 1."""
        return when(col(self.label) == 1, self.positive_weight).otherwise(1.0)

    def _up_to(self, cutoffs: Mapping[int, int | None]) -> Column:
        return coalesce(
            _hash(self.key, self.seed)
            <= map_values(self.label, cutoffs).cast("bigint"),
            lit(False),
        )


def _hash(key: str, seed: int) -> Column:
    """Return a seeded hash of the key. xxhash64 is a bijection on 64-bit input, so distinct ids never collide."""
    return xxhash64(lit(seed), col(key).cast("bigint"))


def _collect_hash_ranges(hashed_df: DataFrame, low_bits: int) -> list[Row]:
    """Bucket by label and hash prefix (ignoring `low_bits`), and collect row counts and min/max hashes in order."""
    buckets_df = hashed_df.groupBy("label", shiftright("hash", low_bits)).agg(
        count("*").alias("rows"),
        F.min("hash").alias("first"),
        F.max("hash").alias("last"),
    )
    return sorted(buckets_df.collect())


def _find_hashes_at_ranks(
    hashed_df: DataFrame, buckets: list[Row], targets: Sequence[tuple[int, int]]
) -> dict[tuple[int, int], int]:
    """Find the hash at each target (label, rank) by repeatedly subdividing the bucket that contains it."""
    low_bits = 64 - _BITS_PER_PASS
    while True:
        hashes, to_refine = {}, set()
        for label, rank in targets:
            bucket, position = _locate_rank(buckets, label, rank)
            if position == 1:
                hashes[label, rank] = bucket.first
            elif position == bucket.rows or bucket.first == bucket.last:
                hashes[label, rank] = bucket.last
            else:
                to_refine.add(bucket)
        if not to_refine:
            return hashes

        low_bits = max(low_bits - _BITS_PER_PASS, 0)
        predicate = lit(False)
        for bucket in to_refine:
            predicate |= (col("label") == bucket.label) & col("hash").between(
                bucket.first, bucket.last
            )
        sub_buckets = _collect_hash_ranges(hashed_df.filter(predicate), low_bits)
        buckets = sorted(
            [*(set(buckets) - to_refine), *sub_buckets],
            key=lambda row: (row.label, row.first),
        )


def _locate_rank(buckets: Sequence[Row], label: int, rank: int) -> tuple[Row, int]:
    """Return the bucket containing the label's row at `rank`, and the row's 1-based position within it."""
    for bucket in buckets:
        if bucket.label == label:
            if rank <= bucket.rows:
                return bucket, rank
            rank -= bucket.rows
    raise ValueError("The rows changed while they were being split")
