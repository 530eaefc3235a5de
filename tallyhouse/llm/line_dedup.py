"""Remove boilerplate lines by probing a sharded minimal perfect hash of the corpus's repeated lines.

Counting lines shuffles only their 128-bit hashes. One half of a hash selects a slot, and the other half is a
fingerprint that verifies the match. Lines unique to one document are not indexed: a lookup miss identifies them.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tallyhouse.llm import arrays
from tallyhouse.llm.columns import text_or_empty
from tallyhouse.llm.perfect_hash import PerfectHash
from tallyhouse.llm.texts import flat_map_blocks, with_kernel
from tallyhouse.operators.joins import skew_safe_join
from tallyhouse.session import materialize, materialize_with_metrics

_COUNT_TYPE = np.dtype("<u2")
_MAX_COUNT = 2**16 - 1
_SHARD_SCHEMA = "shard long, probes long, bits binary, levels binary, fingerprints binary, counts binary, keepers binary"
_RESULT_SCHEMA = "text string, n_lines long, n_dropped long"
_BYTES_PER_SLOT = 19


@dataclass(frozen=True)
class LineDedupSettings:
    """Boilerplate thresholds and tuning options. The last three affect only the execution plan, never the result."""

    min_chars: int = 20
    min_documents: int = 3
    slots_per_shard: int = 100_000
    probes_per_task: int = 1_000_000
    max_broadcast_bytes: int = 64 * 2**20

    def __post_init__(self) -> None:
        if not 2 <= self.min_documents <= _MAX_COUNT:
            raise ValueError(f"min_documents must lie from 2 to {_MAX_COUNT}")


@dataclass(frozen=True)
class _Lines:
    """The lines of a block of texts, with the position, source row and hash of each line of at least `min_chars`."""

    lines: pa.Array
    offsets: np.ndarray
    places: np.ndarray
    rows: np.ndarray
    addresses: np.ndarray
    fingerprints: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, min_chars: int) -> _Lines:
        split = pc.split_pattern(texts, "\n")
        lines = split.flatten()
        offsets = split.offsets.to_numpy()
        keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines))
        indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
        eligible_keys = keys.cast(pa.large_binary()).to_numpy(zero_copy_only=False)[
            indices
        ]
        digests = b"".join(map(xxhash.xxh3_128_digest, eligible_keys))
        addresses, fingerprints = np.frombuffer(digests, "<i8").reshape(-1, 2).T
        return cls(
            lines,
            offsets,
            indices,
            arrays.segment_ids(offsets)[indices],
            addresses.copy(),
            fingerprints.copy(),
        )


@dataclass(frozen=True)
class _Shard:
    """An index shard. Each slot stores a line's fingerprint, its document count, and the `doc_id` that retains it."""

    lookup: PerfectHash
    fingerprints: np.ndarray
    counts: np.ndarray
    keepers: np.ndarray

    @classmethod
    def from_row(cls, row: Mapping[str, bytes]) -> _Shard:
        return cls(
            PerfectHash(
                np.frombuffer(row["bits"], "<u8"), np.frombuffer(row["levels"], "<i8")
            ),
            np.frombuffer(row["fingerprints"], "<i8"),
            np.frombuffer(row["counts"], _COUNT_TYPE),
            np.frombuffer(row["keepers"], "<i8"),
        )

    def drops(
        self,
        addresses: np.ndarray,
        fingerprints: np.ndarray,
        doc_ids: np.ndarray,
        min_docs: int,
    ) -> np.ndarray:
        """Return a mask of lines that occur in at least `min_docs` documents and are retained by another document."""
        slots = self.lookup.slots(addresses)
        is_indexed = (slots >= 0) & (self.fingerprints[slots] == fingerprints)
        return (
            is_indexed
            & (self.counts[slots] >= min_docs)
            & (self.keepers[slots] != doc_ids)
        )


def drop_repeated_lines(
    docs: DataFrame, settings: LineDedupSettings = LineDedupSettings()
) -> DataFrame:
    """Remove boilerplate lines from `text`, and add or replace `n_lines` (before removal) and `n_dropped`.

    Texts are split on line feeds. Lines are compared after ASCII whitespace trimming and ASCII lowercasing. A line of
    at least `min_chars` code points that occurs in at least `min_documents` documents is retained only in the one with
    the largest `doc_id`, which keeps all of its occurrences.

    A null or empty text counts as one empty line and is returned empty. Each row counts as a document; rows with the
    same `doc_id` retain the same lines, and a null `doc_id` sorts lowest. Other columns pass through.

    An index that fits in `max_broadcast_bytes` is broadcast, which avoids shuffling the documents. For a larger index,
    probes are shuffled to its shards and the line numbers to drop are joined back to the documents.
    """
    texts = docs.select(
        _doc_id_or_sentinel().alias("holder"), text_or_empty().alias("text")
    )
    repeated, metrics = materialize_with_metrics(
        _find_repeated_lines(texts, settings.min_chars), slots=count("*")
    )
    n_shards = metrics["slots"] // settings.slots_per_shard + 1
    sharded_lines = repeated.withColumn("shard", pmod("fingerprint", lit(n_shards)))
    shards = sharded_lines.groupBy("shard").applyInArrow(_build_shard, _SHARD_SCHEMA)
    if metrics["slots"] * _BYTES_PER_SLOT <= settings.max_broadcast_bytes:
        return _probe_with_broadcast(docs, shards, n_shards, settings)
    return _drop_listed_lines(
        docs, _probe_with_shuffle(texts, shards, n_shards, settings)
    )


def _doc_id_or_sentinel() -> Column:
    return coalesce(col("doc_id").cast("long"), lit(-(2**63)))


def _find_repeated_lines(texts: DataFrame, min_chars: int) -> DataFrame:
    def count_occurrences(block: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        parsed = _Lines.of(block["text"], min_chars)
        order = np.lexsort((parsed.fingerprints, parsed.addresses, parsed.rows))
        keys = parsed.addresses[order], parsed.fingerprints[order], parsed.rows[order]
        group_starts = np.flatnonzero(arrays.run_starts(*keys))
        addresses, fingerprints, rows = (key[group_starts] for key in keys)
        return (
            addresses,
            fingerprints,
            block["holder"].to_numpy()[rows],
            np.diff(group_starts, append=len(order)),
        )

    occurrences = flat_map_blocks(
        texts,
        count_occurrences,
        "address long, fingerprint long, holder long, times long",
    )
    line_counts = occurrences.groupBy("address", "fingerprint").agg(
        count("*").alias("documents"),
        F.max("holder").alias("keeper"),
        F.sum("times").alias("times"),
    )
    return line_counts.filter(col("documents") > 1)


def _build_shard(lines: pa.Table) -> pa.Table:
    addresses = lines["address"].to_numpy()
    lookup = PerfectHash.of(addresses)
    lines_by_slot = lines.take(np.argsort(lookup.slots(addresses)))
    buffers = {
        "bits": lookup.bits,
        "levels": lookup.levels,
        "fingerprints": lines_by_slot["fingerprint"].to_numpy(),
        "counts": np.minimum(lines_by_slot["documents"].to_numpy(), _MAX_COUNT).astype(
            _COUNT_TYPE
        ),
        "keepers": lines_by_slot["keeper"].to_numpy(),
    }
    metadata = {
        "shard": lines["shard"][0].as_py(),
        "probes": pc.sum(lines["times"]).as_py(),
    }
    return pa.Table.from_pylist(
        [metadata | {name: buffer.tobytes() for name, buffer in buffers.items()}]
    )


def _probe_with_broadcast(
    docs: DataFrame, shards: DataFrame, n_shards: int, settings: LineDedupSettings
) -> DataFrame:
    index_bc = docs.sparkSession.sparkContext.broadcast(
        {row["shard"]: _Shard.from_row(row) for row in shards.collect()}
    )

    def kernel(texts: pa.Array, doc_ids: pa.Array) -> tuple:
        parsed = _Lines.of(texts, settings.min_chars)
        probes = parsed.addresses, parsed.fingerprints, doc_ids.to_numpy()[parsed.rows]
        shard_ids = parsed.fingerprints % n_shards
        drop_mask = np.zeros(len(shard_ids), bool)
        for shard_id, shard in index_bc.value.items():
            indices = np.flatnonzero(shard_ids == shard_id)
            drop_mask[indices] = shard.drops(
                *(column[indices] for column in probes), settings.min_documents
            )
        return _remove_lines(parsed.lines, parsed.offsets, parsed.places[drop_mask])

    return with_kernel(
        docs, text_or_empty(), kernel, _RESULT_SCHEMA, _doc_id_or_sentinel()
    )


def _probe_with_shuffle(
    texts: DataFrame, shards: DataFrame, n_shards: int, settings: LineDedupSettings
) -> DataFrame:
    """Return the `line_numbers` to drop from each affected text. Hot shards are replicated and their probes salted."""

    def build_probes(block: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        parsed = _Lines.of(block["text"], settings.min_chars)
        doc_ids, text_hashes = (
            block[name].to_numpy()[parsed.rows] for name in ("holder", "version")
        )
        return (
            parsed.addresses,
            parsed.fingerprints,
            doc_ids,
            text_hashes,
            parsed.places - parsed.offsets[parsed.rows],
        )

    def probe_shard(probes: pa.Table, shard: pa.Table) -> pa.Table:
        drop_mask = np.zeros(len(probes), bool)
        for row in shard.to_pylist():
            probe_columns = (
                probes[name].to_numpy() for name in ("address", "fingerprint", "holder")
            )
            drop_mask = _Shard.from_row(row).drops(
                *probe_columns, settings.min_documents
            )
        return probes.select(["holder", "version", "line_number"]).filter(drop_mask)

    raw_probes = flat_map_blocks(
        texts.withColumn("version", xxhash64("text")),
        build_probes,
        "address long, fingerprint long, holder long, version long, line_number long",
    )
    probes_with_ids = raw_probes.withColumn("serial", monotonically_increasing_id())
    probes, metrics = materialize_with_metrics(probes_with_ids, n=count("*"))
    expected_probes = col("probes") + metrics["n"] / n_shards
    shards = materialize(
        shards.withColumn("copies", ceil(expected_probes / settings.probes_per_task))
    )
    sharded_probes = probes.withColumn("shard", pmod("fingerprint", lit(n_shards)))
    routed_probes = skew_safe_join(
        sharded_probes, shards.select("shard", "copies"), ["shard"]
    )
    replicas = shards.select(
        explode(sequence(lit(0), col("copies") - 1)).alias("copy"), "*"
    )
    lines_to_drop = (
        routed_probes.withColumn("copy", pmod(xxhash64("serial"), "copies"))
        .drop("serial", "copies")
        .groupBy("shard", "copy")
        .cogroup(replicas.groupBy("shard", "copy"))
        .applyInArrow(probe_shard, "holder long, version long, line_number long")
    )
    return lines_to_drop.groupBy("holder", "version").agg(
        collect_set("line_number").alias("line_numbers")
    )


def _drop_listed_lines(docs: DataFrame, lines_to_drop: DataFrame) -> DataFrame:
    def kernel(texts: pa.Array, line_numbers: pa.Array) -> tuple:
        split = pc.split_pattern(texts, "\n")
        offsets = split.offsets.to_numpy()
        drop_indices = (
            offsets[line_numbers.value_parent_indices().to_numpy()]
            + line_numbers.flatten().to_numpy()
        )
        return _remove_lines(split.flatten(), offsets, drop_indices)

    text_hash = xxhash64(text_or_empty()).alias("version")
    keyed_docs = docs.select(
        struct("*").alias("doc"), _doc_id_or_sentinel().alias("holder"), text_hash
    )
    # Pass the line numbers in `n_dropped`, which is overwritten anyway, to avoid colliding with an input column.
    joined = skew_safe_join(
        keyed_docs, lines_to_drop, ["holder", "version"], "left"
    ).select("doc", "line_numbers")
    flattened = joined.select(
        col("doc").withField("n_dropped", col("line_numbers")).alias("doc")
    ).select("doc.*")
    return with_kernel(
        flattened, text_or_empty(), kernel, _RESULT_SCHEMA, col("n_dropped")
    )


def _remove_lines(
    lines: pa.Array, offsets: np.ndarray, drop_indices: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    keep_mask = np.ones(len(lines), bool)
    keep_mask[drop_indices] = False
    n_retained = arrays.segment_sums(keep_mask, offsets)
    texts = pc.binary_join(
        arrays.to_list_array(
            lines.filter(keep_mask), arrays.lengths_to_offsets(n_retained)
        ),
        pa.scalar("\n", lines.type),
    )
    return texts, np.diff(offsets), np.diff(offsets) - n_retained
