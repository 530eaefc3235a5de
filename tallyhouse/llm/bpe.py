"""Byte-level BPE encoding and decoding using a two-tier lookup.

Pre-tokens that exactly match a vocabulary entry are resolved with a minimal perfect hash. Only the remaining ones go
through BPE merging, which uses a min-heap of adjacent pairs over a linked list of bytes. No shuffle is required.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Mapping
from functools import cached_property, partial
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length, lit, substring

from tallyhouse.llm import arrays
from tallyhouse.llm.columns import text_or_empty
from tallyhouse.llm.perfect_hash import PerfectHash
from tallyhouse.llm.pretokens import ID_TYPE, EncodingCache, encode_texts
from tallyhouse.llm.texts import with_kernel
from tallyhouse.sources import files

# Exclusive upper bound on token ids, needed because the vocabulary is broadcast.
MAX_VOCABULARY = 2**21


class Vocabulary:
    """A mapping of tokens to ranks. A token's rank is both its id and its merge priority."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if not all(bytes([byte]) in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary must hold every single byte")
        if len(set(ranks.values())) < len(ranks) or not all(
            0 <= rank < MAX_VOCABULARY for rank in ranks.values()
        ):
            raise ValueError(
                f"Ranks must be distinct and lie from 0 to {MAX_VOCABULARY - 1}"
            )
        self.ranks = dict(ranks)
        hashes = arrays.hash_bytes(ranks)
        self.lookup = PerfectHash.of(hashes)
        slot_order = np.argsort(self.lookup.slots(hashes))
        self.slot_tokens = pa.array(list(ranks), pa.large_binary()).take(slot_order)
        self.slot_ids = np.array(list(ranks.values()), ID_TYPE)[slot_order]

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Vocabulary:
        """Load a vocabulary from a file with one Base64-encoded token and its rank per line."""
        files.require_path_exists(spark, path, "Vocabulary")
        entries = (
            line.split()
            for line in files.read_file(spark, path).splitlines()
            if line.strip()
        )
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids."""
        return encode_texts(texts, self._encode_pretokens)

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each row of packed token ids to bytes."""
        ids, offsets = arrays.unpack(packed_ids, ID_TYPE)
        data, token_offsets = arrays.unpack(
            self._tokens_by_id.take(np.minimum(ids, len(self._tokens_by_id) - 1))
        )
        return arrays.pack(data, token_offsets[offsets])

    def _encode_pretokens(self, pieces: pa.Array) -> pa.Array:
        # An out-of-vocabulary pre-token maps to an arbitrary slot or none; the equality check rejects both cases.
        slots = self.lookup.slots(
            arrays.hash_bytes(pieces.to_numpy(zero_copy_only=False))
        ).clip(min=0)
        in_vocabulary = np.asarray(pc.equal(self.slot_tokens.take(slots), pieces))
        ids = self.slot_ids[slots[in_vocabulary]]
        packed_matches = arrays.pack(ids, np.arange(len(ids) + 1))
        return arrays.interleave(
            in_vocabulary,
            packed_matches,
            self._merged.ids_of(pieces.filter(~in_vocabulary)),
        )

    @cached_property
    def _merged(self) -> EncodingCache:
        return EncodingCache(partial(_merge, self.ranks))

    @cached_property
    def _tokens_by_id(self) -> pa.Array:
        tokens = ["\N{REPLACEMENT CHARACTER}".encode()] * (max(self.ranks.values()) + 2)
        for token, rank in self.ranks.items():
            tokens[rank] = token
        return pa.array(tokens, pa.large_binary())


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize the full `text`, adding `token_ids` (packed little-endian uint32) and the token count `n_tokens`.

    Special-token strings are treated as ordinary text. Null or empty text produces no ids. Rows are encoded
    independently, including duplicates, and an n-byte pre-token takes O(n log n) time. Existing `token_ids` and
    `n_tokens` columns are replaced.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def kernel(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        packed_ids = broadcast_vocab.value.encode(texts)
        return packed_ids, _count_tokens(packed_ids)

    return with_kernel(docs, text_or_empty(), kernel, "token_ids binary, n_tokens long")


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids` to bytes, adding or replacing the `decoded` column.

    The result is not cast to a string because a slice of ids may end mid-character. Null ids decode to empty bytes,
    out-of-vocabulary ids decode to U+FFFD, and trailing bytes that do not form a complete id are ignored.
    """
    broadcast_vocab = encoded.sparkSession.sparkContext.broadcast(vocabulary)
    packed_ids = coalesce("token_ids", lit(b""))
    complete_ids = substring(
        packed_ids, 1, length(packed_ids) - length(packed_ids) % ID_TYPE.itemsize
    )
    return with_kernel(
        encoded,
        complete_ids,
        lambda ids: [broadcast_vocab.value.decode(ids)],
        "decoded binary",
    )


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return the same columns as `decode(encode(docs))`, using one Python worker per task instead of two."""
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def kernel(texts: pa.Array) -> tuple[pa.Array, np.ndarray, pa.Array]:
        packed_ids = broadcast_vocab.value.encode(texts)
        return (
            packed_ids,
            _count_tokens(packed_ids),
            broadcast_vocab.value.decode(packed_ids),
        )

    return with_kernel(
        docs, text_or_empty(), kernel, "token_ids binary, n_tokens long, decoded binary"
    )


def _count_tokens(packed_ids: pa.Array) -> np.ndarray:
    return np.diff(arrays.unpack(packed_ids, ID_TYPE)[1])


def _merge(ranks: Mapping[bytes, int], piece: bytes) -> bytes:
    """Apply BPE merges to a pre-token and return its packed token ids.

    The lowest-ranked adjacent pair is merged, leftmost first on ties, until no mergeable pairs remain. Each token is
    indexed by its starting byte offset. The heap uses lazy deletion: stale entries that no longer match `pair_ranks`
    are skipped when popped.
    """
    size, get_rank = len(piece), ranks.get
    next_pos = list(range(1, size + 1))
    prev_pos = list(range(-1, size))
    pair_ranks = [get_rank(piece[pos : pos + 2]) for pos in range(size - 1)] + [None]
    heap = [
        rank * size + pos for pos, rank in enumerate(pair_ranks) if rank is not None
    ]
    heapify(heap)
    while heap:
        rank, left = divmod(heappop(heap), size)
        if pair_ranks[left] != rank:
            continue
        right = next_pos[left]
        end = next_pos[left] = next_pos[right]
        prev_pos[end] = left
        pair_ranks[right] = None
        rank = pair_ranks[left] = (
            get_rank(piece[left : next_pos[end]]) if end < size else None
        )
        if rank is not None:
            heappush(heap, rank * size + left)
        if left:
            prev_start = prev_pos[left]
            rank = pair_ranks[prev_start] = get_rank(piece[prev_start:end])
            if rank is not None:
                heappush(heap, rank * size + prev_start)

    ids, pos = [], 0
    while pos < size:
        ids.append(get_rank(piece[pos : next_pos[pos]]))
        pos = next_pos[pos]
    return struct.pack(f"<{len(ids)}I", *ids)
