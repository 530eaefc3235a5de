"""Tests for byte-level BPE against tiktoken, and for the underlying perfect hash and pre-tokenizer."""

import hashlib
import struct
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import arrays, bpe, queries
from tallyhouse.llm.perfect_hash import PerfectHash
from tallyhouse.llm.pretokens import EncodingCache
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    load_texts,
    get_tokenizer_path,
    with_conflicting_columns,
)
from tests.support import get_data_dir, frame, get_physical_plan, rows

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_FRAGMENTS = [
    *"' \t\n\r\xa0　\x1c\x85stmdé1²!_中😀",
    "re",
    "ve",
    "ll",
    "  ",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def vocabulary(spark):
    return bpe.Vocabulary.read(spark, get_tokenizer_path(queries.ENCODING_RANKS))


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    reference = tiktoken.Encoding(
        "test",
        pat_str=PRETOKENIZER_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return lambda text: np.array(reference.encode_ordinary(text or ""), "<u4").tobytes()


@pytest.mark.parametrize("count", [0, 1, 2, 1000, 100_000])
def test_perfect_hash_is_minimal_and_compact(count):
    keys = arrays.mix64(np.arange(count))
    perfect_hash = PerfectHash.of(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert perfect_hash.bits.nbytes * 8 <= 4 * count + 256
    assert perfect_hash.slots(arrays.mix64(np.arange(50), seed=9)).max() < count


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.of(np.array([1, 2, 1]))


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=5,
    )
)
def test_encoding_matches_tiktoken_and_round_trips(vocabulary, expected_ids, texts):
    encoded = vocabulary.encode(pa.array(["skipped", *texts])[1:])
    assert encoded.to_pylist() == list(map(expected_ids, texts))
    assert vocabulary.decode(encoded).to_pylist() == [text.encode() for text in texts]


def test_edge_case_rows_round_trip_without_shuffle(spark, vocabulary, expected_ids):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS), "token_ids", "N_TOKENS", "decoded"
    )
    result = bpe.decode(bpe.encode(docs.union(docs), vocabulary), vocabulary)
    expected = [
        (i, expected_ids(text), (text or "").encode(), "extra")
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert rows(result, "doc_id", "token_ids", "decoded", "count") == sorted(
        expected * 2
    )
    assert "Exchange" not in get_physical_plan(result)
    assert bpe.encode(docs.limit(0), vocabulary).count() == 0


def test_handles_malformed_token_ids_and_invalid_utf8(spark, vocabulary):
    # The truncated ids and corrupted text are synthetic.
    token_id = struct.pack("<I", vocabulary.ranks[b"a"])
    encoded_df = frame(
        spark,
        "token_ids binary",
        [(None,), (token_id + b"\x01",), (token_id + struct.pack("<I", 2**32 - 1),)],
    )
    assert rows(bpe.decode(encoded_df, vocabulary), "decoded") == [
        (b"",),
        (b"a",),
        ("a�".encode(),),
    ]
    corrupted_df = bpe.encode(
        spark.sql("SELECT CAST(X'61FF' AS STRING) AS text"), vocabulary
    )
    assert rows(bpe.decode(corrupted_df, vocabulary), "decoded") == [("a�".encode(),)]


def test_encoding_cache_size_is_bounded():
    cache = EncodingCache(bytes.upper, capacity=10)
    pretokens = [b"x%d" % (i % 37) for i in range(500)] + [b"y" * 100]
    for _ in range(3):
        assert cache.ids_of(pa.array(pretokens, pa.large_binary())).to_pylist() == [
            pretoken.upper() for pretoken in pretokens
        ]
    assert cache.table.nbytes == 640 and b"yyy" not in cache.table.tobytes()


@pytest.mark.parametrize(
    ("size", "ids_size", "encodings"),
    [(23, 39, 1), (24, 4, 2), (1, 40, 2), (256 + 5, 4, 2)],
)
def test_pretoken_is_reencoded_only_if_too_large_for_cache_slot(
    size, ids_size, encodings
):
    encode = Mock(return_value=b"i" * ids_size)
    cache = EncodingCache(encode, capacity=1)
    for _ in range(2):
        assert cache.ids_of(pa.array([b"x" * size], pa.large_binary())).to_pylist() == [
            b"i" * ids_size
        ]
    assert encode.call_count == encodings


def test_cache_distinguishes_pretokens_by_trailing_null_bytes():
    cache = EncodingCache(bytes.upper, capacity=1)
    for pretoken in b"\0", b"a", b"a\0", b"a\0\0", b"a":
        assert cache.ids_of(pa.array([pretoken], pa.large_binary())).to_pylist() == [
            pretoken.upper()
        ]


def test_round_trip_query_returns_digests_for_every_document(spark, expected_ids):
    def compute_digests(text):
        ids = expected_ids(text)
        return (
            len(ids) // 4,
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    expected = [
        (doc_id, *compute_digests(text))
        for doc_id, text in load_texts("sf0.001").items()
    ]
    assert rows(queries.encoding_round_trip(spark, get_data_dir("sf0.001"))) == expected
