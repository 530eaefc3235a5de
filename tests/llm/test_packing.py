"""Test sum-of-squares bin packing against its definition, and packed sequences against the tokenizers library."""

import json
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tallyhouse.llm import packing, queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    load_texts,
    get_tokenizer_path,
    with_conflicting_columns,
)
from tests.support import get_data_dir, frame, rows


@pytest.fixture(scope="module")
def tokenizer(spark):
    return packing.DocumentTokenizer.read(
        spark, get_tokenizer_path(queries.PACKING_TOKENIZER)
    )


@pytest.fixture(scope="module")
def expected_ids():
    reference_tokenizer = Tokenizer.from_file(
        get_tokenizer_path(queries.PACKING_TOKENIZER)
    )
    reference_tokenizer.encode_special_tokens = True
    return lambda text: np.array(
        [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 0],
        "<u4",
    ).tobytes()


def assert_contiguous_packing(placements_df, capacity):
    sequence_lengths = Counter()
    for sequence_id, offset, length in rows(
        placements_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return sequence_lengths


def test_each_placement_minimizes_sum_of_squares():
    def sum_of_squares_after(gaps, target_bin, size):
        gap_counts = Counter(
            gap - size * (bin_id == target_bin) for bin_id, gap in enumerate(gaps)
        )
        return sum(count**2 for gap, count in gap_counts.items() if gap)

    packer = packing.SumOfSquaresPacker(20)
    gaps = []
    rng = random.Random(1)
    for size in (rng.randint(1, 20) for _ in range(400)):
        candidate_costs = [
            sum_of_squares_after(gaps, bin_id, size)
            for bin_id, gap in enumerate(gaps)
            if gap >= size
        ]
        target_bin, offset = packer.place(size)
        if candidate_costs:
            assert sum_of_squares_after(gaps, target_bin, size) == min(candidate_costs)
        else:
            gaps.append(20)
        assert offset == 20 - gaps[target_bin] and gaps[target_bin] >= size
        gaps[target_bin] -= size


def test_edge_case_documents_round_trip_through_packing(spark, tokenizer, expected_ids):
    boundary_texts = [" a" * count for count in (62, 63, 64, 127)]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        "it's <|endoftext|>  here",
        *(generate_text(size, size) for size in range(1, 40)),
    ]
    docs = with_conflicting_columns(
        documents(spark, texts), "piece", "length", "offset"
    )
    placements_df = packing.place_pieces(
        packing.split_into_pieces(docs, tokenizer, 64), 64, pieces_per_shard=500
    )
    assert_contiguous_packing(placements_df, 64)

    sequences = dict(
        rows(packing.assemble_sequences(placements_df), "sequence_id", "token_ids")
    )
    reconstructed = defaultdict(bytes)
    for doc_id, piece, start, length, sequence_id, offset in rows(
        placements_df.drop("token_ids")
    ):
        assert start * 4 == len(reconstructed[doc_id]) and (piece == 0 or length == 64)
        reconstructed[doc_id] += sequences[sequence_id][
            4 * offset : 4 * (offset + length)
        ]
    assert list(reconstructed.values()) == list(map(expected_ids, texts))


def test_handles_duplicate_rows_null_ids_and_empty_input(spark, tokenizer):
    docs = frame(
        spark, "doc_id long, text string", [(1, "a b c"), (1, "a b c"), (None, None)]
    )
    placements_df = packing.place_pieces(
        packing.split_into_pieces(docs, tokenizer, 8), 8
    )
    assert rows(placements_df, "doc_id", "length", "sequence_id", "offset") == [
        (None, 1, 1, 0),
        (1, 4, 0, 0),
        (1, 4, 0, 4),
    ]
    assert (
        packing.place_pieces(
            packing.split_into_pieces(docs.limit(0), tokenizer)
        ).count()
        == 0
    )


def test_packing_plan_is_independent_of_partitioning(spark):
    pieces = spark.range(3000).selectExpr(
        "id AS doc_id", "0 AS piece", "pmod(hash(id), 90) + 1 AS length"
    )
    plans = [
        rows(
            packing.place_pieces(
                pieces.repartition(num_partitions), 100, pieces_per_shard=700
            )
        )
        for num_partitions in (1, 5)
    ]
    assert plans[0] == plans[1]
    with pytest.raises(Exception, match="needs a length from 1 to 50"):
        packing.place_pieces(pieces, 50).collect()


def test_each_task_packs_at_most_one_shard(spark):
    pieces = spark.range(6000).selectExpr(
        "id AS doc_id", "0 AS piece", "pmod(hash(id), 90) + 1 AS length"
    )
    placements_df = packing.place_pieces(pieces, 100, pieces_per_shard=300)
    counts = [
        count
        for _, count in rows(
            placements_df.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
        )
    ]
    assert sum(counts) == 6000 and len(counts) == 21 and max(counts) < 400


def test_tokenizer_with_normalizer_encodes_whole_texts(tokenizer, expected_ids):
    definition = json.loads(tokenizer.definition) | {
        "normalizer": {"type": "Lowercase"}
    }
    lowercase_tokenizer = packing.DocumentTokenizer(json.dumps(definition))
    assert lowercase_tokenizer.encode(pa.array(["Hello World"])).to_pylist() == [
        expected_ids("hello world")[:-4]
    ]


def test_packing_query_wastes_under_one_percent_of_capacity(spark, expected_ids):
    plan = queries.packing_plan(spark, get_data_dir("sf0.01"))
    token_ids = {
        doc_id: expected_ids(text) for doc_id, text in load_texts("sf0.01").items()
    }
    for doc_id, start, length, checksum in rows(
        plan, "doc_id", "start", "length", "ids_crc32"
    ):
        assert checksum == zlib.crc32(
            token_ids[doc_id][4 * start : 4 * (start + length)]
        )
    sequence_lengths = assert_contiguous_packing(plan, 2048)
    assert sequence_lengths.total() * 4 == sum(map(len, token_ids.values()))
    assert sequence_lengths.total() > 0.99 * 2048 * len(sequence_lengths)
