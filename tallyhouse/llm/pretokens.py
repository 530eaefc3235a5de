r"""Pre-tokenize texts for byte-level BPE and encode each distinct pre-token only once.

Splitting is vectorized over a batch of texts and is equivalent to matching this regex:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Token ids are packed into bytes as little-endian uint32 values, the format that training data loaders read.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from tallyhouse.llm import arrays

ID_TYPE = np.dtype("<u4")

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# The code points with Unicode's White_Space property.
_WHITE_SPACE = (
    *range(9, 14),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)


class EncodingCache:
    """Fixed-size, direct-mapped cache of token ids for short pre-tokens, with 64 bytes per slot.

    A hash collision evicts the existing entry. Each slot stores the full key, so there are no false hits.
    `encode` must not reference the cache's owner: the reference cycle would retain worker memory after the job ends.
    """

    _KEY_BYTES, _IDS_BYTES = 24, 40

    def __init__(
        self, encode: Callable[[bytes], bytes], capacity: int = 700_000
    ) -> None:
        self.encode = encode
        self.table = np.zeros((capacity, self._KEY_BYTES + self._IDS_BYTES), np.uint8)

    def ids_of(self, pretokens: pa.Array) -> pa.Array:
        """Return the packed token ids of each pre-token, encoding only the cache misses."""
        keys = _pad_values(pretokens, self._KEY_BYTES)
        slots = reduce(
            lambda acc, word: arrays.mix64(acc ^ word), keys.view(np.uint64).T, 0
        ) % len(self.table)
        cached_keys, cached_ids = np.hsplit(self.table[slots], [self._KEY_BYTES])
        is_hit = (cached_keys.view(np.uint64) == keys.view(np.uint64)).all(axis=1)

        misses = pretokens.filter(~is_hit).to_numpy(zero_copy_only=False)
        encoded_misses = pa.array(list(map(self.encode, misses)), pa.large_binary())
        new_keys = keys[~is_hit]
        new_ids = _pad_values(encoded_misses, self._IDS_BYTES)
        is_cacheable = (new_keys[:, -1] < self._KEY_BYTES) & (
            new_ids[:, -1] < self._IDS_BYTES
        )
        self.table[slots[~is_hit][is_cacheable]] = np.hstack([new_keys, new_ids])[
            is_cacheable
        ]
        return arrays.interleave(
            is_hit, _unpad_values(cached_ids[is_hit]), encoded_misses
        )


def encode_texts(
    texts: pa.Array, encode_distinct: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Return the packed token ids of each text, using `encode_distinct` to map distinct pre-tokens to packed ids."""
    pretokens, text_offsets = split_pretokens(texts)
    encoded = pc.dictionary_encode(pretokens)
    ids, pretoken_offsets = arrays.unpack(
        encode_distinct(encoded.dictionary).take(encoded.indices)
    )
    return arrays.pack(ids, pretoken_offsets[text_offsets])


def split_pretokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat binary array of all pre-tokens and each text's offsets into that array."""
    data, text_byte_offsets = arrays.unpack(texts)
    is_lead_byte = (data & 0xC0) != 0x80
    code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
    is_boundary = np.zeros(len(code_points) + 1, bool)
    is_boundary[
        arrays.lengths_to_offsets(arrays.segment_sums(is_lead_byte, text_byte_offsets))
    ] = True

    is_start = np.zeros(len(data), bool)
    is_start[is_lead_byte] = _match_starts(code_points, is_boundary)
    offsets = np.append(np.flatnonzero(is_start), len(data))
    return arrays.pack(data, offsets), np.searchsorted(offsets, text_byte_offsets)


def _pad_values(values: pa.Array, width: int) -> np.ndarray:
    """Zero-pad or truncate each value to `width` bytes. The last byte stores its length, or `width` if truncated."""
    data, offsets = arrays.unpack(values)
    lengths = np.minimum(np.diff(offsets), width).astype(np.uint8)
    rows = sliding_window_view(np.pad(data, (0, width)), width)[offsets[:-1]]
    rows *= np.arange(width, dtype=np.uint8) < lengths[:, None]
    rows[:, -1] = lengths
    return rows


def _unpad_values(rows: np.ndarray) -> pa.Array:
    return arrays.pack(
        rows[np.arange(rows.shape[1], dtype=np.uint8) < rows[:, -1:]],
        arrays.lengths_to_offsets(rows[:, -1]),
    )


def _match_starts(code_points: np.ndarray, is_boundary: np.ndarray) -> np.ndarray:
    """Flag the code points that start a pre-token. `is_boundary` marks each text's start and the end of the batch."""
    classes = _character_classes().take(code_points)
    is_start = is_boundary.copy()
    is_start[1:-1] |= classes[1:] != classes[:-1]

    # Split off the last whitespace character before non-whitespace. If it is a space, it prefixes the next pre-token.
    is_space = classes == _SPACE
    last_spaces = np.flatnonzero(is_space[:-1] & ~is_space[1:] & ~is_boundary[1:-1])
    is_start[last_spaces] = True
    is_start[last_spaces[code_points[last_spaces] == ord(" ")] + 1] = False

    apostrophes = np.flatnonzero(is_start[:-1] & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True
    return is_start[:-1]


@cache
def _character_classes() -> np.ndarray:
    code_points = np.r_[0:0xD800, 0xE000:0x110000].astype("<u4")
    data = np.frombuffer(str(code_points, "utf-32-le").encode(), np.uint8)
    characters = arrays.pack(
        data, np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    ).cast(pa.large_string())
    classes = np.full(0x110000, _OTHER, np.uint8)
    classes[
        code_points[pc.utf8_is_alpha(characters).to_numpy(zero_copy_only=False)]
    ] = _LETTER
    classes[
        code_points[pc.utf8_is_numeric(characters).to_numpy(zero_copy_only=False)]
    ] = _NUMBER
    classes[list(_WHITE_SPACE)] = _SPACE
    return classes
