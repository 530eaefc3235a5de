"""Pack documents into training sequences with sum-of-squares bin packing (Csirik et al., JACM 2006).

Only documents longer than a sequence are split. The three steps are `split_into_pieces`, `place_pieces` and
`assemble_sequences`. If only a packing plan is needed, token ids can be dropped after the first.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Iterator
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    greatest,
    lit,
    octet_length,
    pmod,
    posexplode,
    sort_array,
    xxhash64,
    zeroifnull,
)
from tokenizers import Tokenizer
from tokenizers.models import Model

from tallyhouse.llm import arrays
from tallyhouse.llm.columns import columns_except, text_or_empty
from tallyhouse.llm.pretokens import ID_TYPE, EncodingCache, encode_texts
from tallyhouse.llm.texts import prepare_workers, with_kernel
from tallyhouse.session import materialize_with_metrics
from tallyhouse.sources import files

# Maximum length of a tokenizer definition in characters, limited because the definition is broadcast.
MAX_DEFINITION_SIZE = 2**26

# Byte-level vocabularies map bytes that are not visible Latin-1 characters to code points starting at 256.
_NONPRINTABLE_BYTE_MAP = {
    byte: 256 + i for i, byte in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])
}


class DocumentTokenizer:
    """Wrapper for a `tokenizers` tokenizer that adds no special tokens and encodes their strings as ordinary text.

    Plain byte-level tokenizers are called once per distinct pre-token, which gives the same ids several times faster.
    """

    def __init__(self, definition: str) -> None:
        if len(definition) > MAX_DEFINITION_SIZE:
            raise ValueError(
                f"A tokenizer definition may have at most {MAX_DEFINITION_SIZE:,} characters"
            )
        self.definition = definition
        config = json.loads(definition)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        self.is_plain_byte_level = (
            not config.get("normalizer")
            and pre_tokenizer.get("type") == "ByteLevel"
            and not pre_tokenizer.get("add_prefix_space")
            and pre_tokenizer.get("use_regex", True)
            and all(token["special"] for token in config.get("added_tokens", ()))
        )

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> DocumentTokenizer:
        """Load a tokenizer from a JSON file."""
        files.require_path_exists(spark, path, "Tokenizer")
        return cls(files.read_file(spark, path).decode())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids."""
        if self.is_plain_byte_level:
            return encode_texts(texts, self._recent.ids_of)
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return pa.array(
            [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings],
            pa.large_binary(),
        )

    @cached_property
    def _recent(self) -> EncodingCache:
        return EncodingCache(partial(_encode_pretoken, self._tokenizer.model))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


class SumOfSquaresPacker:
    """Online bin packer that minimises the sum of squared open-bin counts per gap (remaining capacity).

    This keeps the gaps varied, so later items often fill one exactly. Ties go to the smallest gap. A new bin is opened
    only if no open bin has room: on a finite input, opening one just to lower the sum uses up to 1.5% more bins.
    """

    _BARRED = 2**60

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.bin_count = 0
        self._bins_by_gap: list[list[int]] = [[] for _ in range(capacity)]
        # Change in the sum of squares when a bin leaves or enters each gap size. Full bins are not counted.
        self._leaving = np.append(np.full(capacity, self._BARRED), self._BARRED // 2)
        self._entering = np.append(0, np.ones(capacity, np.int64))

    def place(self, size: int) -> tuple[int, int]:
        """Add an item and return its bin id and its offset within the bin."""
        if not 1 <= size <= self.capacity:
            raise ValueError(
                f"Every piece needs a length from 1 to {self.capacity}, not {size}"
            )
        gap = size + int((self._leaving[size:] + self._entering[:-size]).argmin())
        if gap == self.capacity:
            bin_id, self.bin_count = self.bin_count, self.bin_count + 1
        else:
            bin_id = self._bins_by_gap[gap].pop()
            self._recount(gap)
        if gap > size:
            self._bins_by_gap[gap - size].append(bin_id)
            self._recount(gap - size)
        return bin_id, self.capacity - gap

    def _recount(self, gap: int) -> None:
        count = len(self._bins_by_gap[gap])
        self._leaving[gap] = 1 - 2 * count if count else self._BARRED
        self._entering[gap] = 1 + 2 * count


def split_into_pieces(
    docs: DataFrame, tokenizer: DocumentTokenizer, capacity: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize each text, append `eos_id`, and split into pieces of `capacity` tokens. Only the first may be shorter.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and packed `token_ids`.
    A null or empty text yields only the EOS token. Every row is treated as a document, even with a null or duplicate
    `doc_id`. Other columns are ignored.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def kernel(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        ids, offsets = arrays.unpack(broadcast_tokenizer.value.encode(texts), ID_TYPE)
        extra_pieces, first_length = np.divmod(np.diff(offsets), capacity)
        piece_offsets = arrays.lengths_to_offsets(extra_pieces + 1)
        lengths = np.full(piece_offsets[-1], capacity)
        lengths[piece_offsets[:-1]] = first_length + 1
        pieces = arrays.pack(
            np.insert(ids, offsets[1:], eos_id), arrays.lengths_to_offsets(lengths)
        )
        return arrays.to_list_array(pieces, piece_offsets), first_length + 1

    encoded = with_kernel(
        docs.select("doc_id", "text"),
        text_or_empty(),
        kernel,
        "pieces array<binary>, first_length long",
    )
    start = col("first_length") + (col("piece").cast("long") - 1) * capacity
    return encoded.select(
        "doc_id", "first_length", posexplode("pieces").alias("piece", "token_ids")
    ).select(
        "doc_id",
        "piece",
        greatest(start, lit(0)).alias("start"),
        (F.length("token_ids") / ID_TYPE.itemsize).cast("long").alias("length"),
        "token_ids",
    )


def estimate_pieces(
    docs: DataFrame, capacity: int = 2048, bytes_per_token: int = 3
) -> int:
    """Estimate the number of pieces without tokenizing the documents."""
    doc_count, total_bytes = docs.agg(
        F.count("*"), zeroifnull(F.sum(octet_length("text")))
    ).first()
    return doc_count + total_bytes // (bytes_per_token * capacity)


def place_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    pieces_per_shard: int = 50_000,
    expected_pieces: int | None = None,
) -> DataFrame:
    """Add or replace each piece's `sequence_id` and `offset`. Pieces in a sequence are contiguous from offset 0.

    Pieces are hash-partitioned into shards by `doc_id` and `piece`, so every shard has the corpus's length distribution
    regardless of source. Each task streams one shard, longest piece first, and keeps only the open bins in memory.
    Ties are broken by `doc_id` and `piece`, so the plan does not depend on the input partitioning.

    The pieces are materialized and counted first, unless `expected_pieces` provides an estimate.
    """
    pieces = pieces.select(*columns_except(pieces, ["sequence_id", "offset"]))
    if expected_pieces is None:
        pieces, metrics = materialize_with_metrics(pieces, pieces=F.count("*"))
        expected_pieces = metrics["pieces"]
    num_shards = expected_pieces // pieces_per_shard + 1
    # Each shard's sequence ids start at its shard id and increase in steps of `num_shards`.
    shard_id = pmod(xxhash64("doc_id", "piece"), lit(num_shards)).alias("sequence_id")
    sharded = pieces.select("*", shard_id, lit(0).cast("long").alias("offset"))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_shard, packer = None, None
        for batch in batches:
            sequence_ids, offsets = [], []
            for shard, length in zip(
                batch["sequence_id"].to_pylist(), batch["length"].to_pylist()
            ):
                if shard != current_shard:
                    current_shard = shard
                    packer = SumOfSquaresPacker(capacity)
                bin_id, offset = packer.place(length)
                sequence_ids.append(shard + bin_id * num_shards)
                offsets.append(offset)
            yield pa.record_batch(
                [*batch.columns[:-2], sequence_ids, offsets], schema=batch.schema
            )

    prepare_workers(pieces.sparkSession)
    partitioned = sharded.repartitionById(num_shards, col("sequence_id").cast("int"))
    return partitioned.sortWithinPartitions(
        "sequence_id", desc("length"), "doc_id", "piece"
    ).mapInArrow(pack_partition, sharded.schema)


def assemble_sequences(placed_pieces: DataFrame) -> DataFrame:
    """Return one row per `sequence_id`, with its packed `token_ids` and its pieces' ordered `doc_ids` and `offsets`."""
    pieces = sort_array(collect_list(F.struct("offset", "doc_id", "token_ids"))).alias(
        "pieces"
    )
    return (
        placed_pieces.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            aggregate(
                "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
            ).alias("token_ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _encode_pretoken(model: Model, piece: bytes) -> bytes:
    ids = [
        token.id
        for token in model.tokenize(
            piece.decode("latin-1").translate(_NONPRINTABLE_BYTE_MAP)
        )
    ]
    return struct.pack(f"<{len(ids)}I", *ids)
