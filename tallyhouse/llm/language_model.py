"""Score documents with a recurrent language model trained on the corpus itself, and with a unigram baseline.

Tokens are ASCII-lowercased words, identified by 64-bit hashes, plus one end token per text. The most frequent words
get their own model symbols. All other words are bucketed by suffix: the model predicts the bucket, and a word's
probability within it comes from exact counts with add-one smoothing. The model therefore covers the whole vocabulary,
with one out-of-vocabulary word per bucket, and its probabilities sum to 1.

Training data is not sampled. In each round, tasks train model replicas on shards of the corpus, and Spark averages
their weights. Shard assignment depends only on the data, so the partitioning does not change the model.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    posexplode,
    xxhash64,
    zeroifnull,
)

from tallyhouse.llm import arrays
from tallyhouse.llm.columns import text_or_empty
from tallyhouse.llm.gru import END, Gru, GruShape
from tallyhouse.llm.texts import BATCH_BYTES, Words, flat_map_blocks, with_kernel
from tallyhouse.operators.joins import skew_safe_join
from tallyhouse.session import materialize

_SYMBOL = np.dtype("<u2")
# Sentinel bucket used to count the end token as a word.
_END_BUCKET = -1


@dataclass(frozen=True)
class LanguageModelSettings:
    """Model and training hyperparameters.

    Each round uses twice as many documents as the last, so most replicas are warm-started from shared trained weights.
    `window` is the truncated backpropagation length in tokens. Counts for at most `broadcast_words` words are
    broadcast; counts for rarer words are looked up with a join.
    """

    shape: GruShape = GruShape()
    buckets: int = 256
    rounds: int = 4
    window: int = 16
    rate: float = 0.02
    tokens_per_shard: int = 1_000_000
    broadcast_words: int = 1_000_000

    def __post_init__(self) -> None:
        if not 0 < self.buckets < self.shape.symbols <= 2**16:
            raise ValueError(
                "The network needs more symbols than buckets, and at most 65,536"
            )


@dataclass(frozen=True)
class _Lexicon:
    """Sorted hashes of the most frequent training `words`, their `counts` and `symbols`, and full-vocabulary totals."""

    words: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray
    buckets: int
    symbol_counts: np.ndarray
    bucket_words: np.ndarray
    distinct_tokens: int

    def encode(self, texts: pa.Array) -> tuple:
        """Return each text's symbols, token counts, partial scores and the hashes of its out-of-lexicon words."""
        words = Words.of(texts, fold_case=True)
        hashes = words.distinct_hashes().view(np.int64)
        buckets = _assign_buckets(words, self.buckets)
        order = np.argsort(hashes)
        indices = np.searchsorted(self.words, hashes[order])
        found = np.searchsorted(self.words, hashes[order], side="right") > indices
        counts = np.zeros(len(hashes), np.int64)
        symbols = (1 + buckets).astype(_SYMBOL)
        counts[order[found]], symbols[order[found]] = (
            self.counts[indices[found]],
            self.symbols[indices[found]],
        )

        log_counts = np.log10(counts + 1)
        end_count = self.symbol_counts[END]
        log_bucket_sizes = np.log10(
            self.symbol_counts[1 : 1 + self.buckets] + self.bucket_words + 1
        )
        log_probs_in_bucket = np.where(
            symbols <= self.buckets, log_counts - log_bucket_sizes[buckets], 0
        )
        unmatched_positions = np.flatnonzero((counts == 0).take(words.codes))
        unmatched_offsets = np.searchsorted(unmatched_positions, words.offsets)
        token_offsets = words.offsets + np.arange(len(words.offsets))
        return (
            arrays.pack(
                np.insert(symbols.take(words.codes), words.offsets[1:], END),
                token_offsets,
            ),
            np.diff(token_offsets),
            np.diff(words.offsets) - np.diff(unmatched_offsets) + (end_count > 0),
            words.total(log_counts) + math.log10(end_count + 1),
            words.total(log_probs_in_bucket),
            arrays.to_list_array(
                hashes[words.codes[unmatched_positions]], unmatched_offsets
            ),
        )


def score_documents(
    docs: DataFrame,
    held_out: Column,
    settings: LanguageModelSettings = LanguageModelSettings(),
) -> DataFrame:
    """Train on the rows that are not `held_out`, and score the full `text` of every row.

    Returns `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, and two log10
    probabilities of the text: `base_score` from the add-one unigram model, and `score` from the recurrent model.

    A null or empty text is encoded as just the end token. Duplicate rows are each trained on and scored, a null
    `doc_id` passes through, a null `held_out` is treated as false, and other columns are ignored. With no training
    rows, the model keeps its initial weights.
    """
    texts = docs.select(
        "doc_id",
        coalesce(held_out, lit(False)).alias("held_out"),
        text_or_empty().alias("text"),
    )
    counts = materialize(
        _count_words(texts.filter(~col("held_out")).select("text"), settings.buckets)
    )
    lexicon, rare_counts = _split_vocabulary(counts, settings)
    lexicon_bc = docs.sparkSession.sparkContext.broadcast(lexicon)
    schema = "symbols binary, n_tokens long, n_known long, log_counts double, log_shares double, unlisted array<long>"
    encoded = with_kernel(
        texts, col("text"), lambda block: lexicon_bc.value.encode(block), schema
    ).drop("text")
    encoded = materialize(encoded.withColumn("serial", monotonically_increasing_id()))

    train_tokens = int(lexicon.symbol_counts.sum())
    weights = _train(encoded.filter(~col("held_out")), lexicon.symbol_counts, settings)

    def score_block(symbols: pa.Array) -> list[np.ndarray]:
        return [
            Gru(settings.shape, weights).log_likelihoods(
                *arrays.unpack(symbols, _SYMBOL)
            )
            / math.log(10)
        ]

    # A block takes one time step per token of its longest document, so large blocks are cheaper here.
    scored = with_kernel(
        encoded, col("symbols"), score_block, "network double", block_bytes=BATCH_BYTES
    )
    rare_words = skew_safe_join(
        encoded.select("serial", explode("unlisted").alias("word")),
        rare_counts,
        ["word"],
    )
    rare_totals = rare_words.groupBy("serial").agg(
        F.count("*").alias("n_rare"), F.sum(log10(col("count") + 1)).alias("log_rare")
    )
    normaliser = col("n_tokens") * math.log10(
        train_tokens + lexicon.distinct_tokens + 1
    )
    return scored.join(rare_totals, "serial", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (col("n_known") + zeroifnull("n_rare")).alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        (col("log_counts") + zeroifnull("log_rare") - normaliser).alias("base_score"),
        (col("network") + col("log_shares") + zeroifnull("log_rare")).alias("score"),
    )


def _assign_buckets(words: Words, n_buckets: int) -> np.ndarray:
    """Assign each distinct word to a bucket by hashing its last two bytes."""
    suffixes = pc.dictionary_encode(
        pc.binary_slice(words.distinct.cast(pa.large_binary()), -2)
    )
    return (arrays.hash_bytes(suffixes.dictionary.to_pylist()) % n_buckets).astype(
        np.int64
    )[suffixes.indices.to_numpy()]


def _count_words(texts: DataFrame, n_buckets: int) -> DataFrame:
    def count_block(block: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        words = Words.of(block["text"], fold_case=True)
        counts = np.bincount(words.codes, minlength=len(words.distinct))
        columns = (
            words.distinct_hashes().view(np.int64),
            _assign_buckets(words, n_buckets),
            counts,
        )
        return tuple(
            np.append(column[counts > 0], end)
            for column, end in zip(columns, (0, _END_BUCKET, len(block)))
        )

    partial_counts = flat_map_blocks(
        texts, count_block, "word long, bucket int, count long"
    )
    return partial_counts.groupBy("word", "bucket").agg(F.sum("count").alias("count"))


def _split_vocabulary(
    counts: DataFrame, settings: LanguageModelSettings
) -> tuple[_Lexicon, DataFrame]:
    """Return the frequent-word lexicon and the remaining word counts. N tokens have under √(2N) distinct counts."""
    bucket_totals = counts.groupBy("bucket").agg(F.sum("count"), F.count("*")).collect()
    symbol_counts, words_per_symbol = np.zeros((2, settings.shape.symbols), np.int64)
    for bucket, n_tokens, n_distinct in bucket_totals:
        symbol_counts[1 + bucket], words_per_symbol[1 + bucket] = n_tokens, n_distinct
    distinct_tokens = int(words_per_symbol.sum())

    word_counts = counts.filter(col("bucket") != _END_BUCKET)
    histogram = sorted(
        word_counts.groupBy("count").agg(F.count("*")).collect(), reverse=True
    )
    cumulative_words = accumulate(n_words for _, n_words in histogram)
    cutoff = next(
        (
            count
            for (count, _), n in zip(histogram, cumulative_words)
            if n > settings.broadcast_words
        ),
        0,
    )
    frequent_words = word_counts.filter(col("count") > cutoff).toArrow().sort_by("word")
    words, buckets, frequencies = (
        column.to_numpy() for column in frequent_words.columns
    )

    symbols = 1 + buckets
    top_indices = np.argsort(-frequencies, kind="stable")[
        : settings.shape.symbols - settings.buckets - 1
    ]
    np.subtract.at(symbol_counts, symbols[top_indices], frequencies[top_indices])
    np.subtract.at(words_per_symbol, symbols[top_indices], 1)
    symbols[top_indices] = 1 + settings.buckets + np.arange(len(top_indices))
    symbol_counts[symbols[top_indices]] = frequencies[top_indices]
    words_per_bucket = words_per_symbol[1 : 1 + settings.buckets]
    lexicon = _Lexicon(
        words,
        frequencies,
        symbols,
        settings.buckets,
        symbol_counts,
        words_per_bucket,
        distinct_tokens,
    )
    return lexicon, word_counts.filter(col("count") <= cutoff).select("word", "count")


def _train(
    encoded: DataFrame, symbol_counts: np.ndarray, settings: LanguageModelSettings
) -> np.ndarray:
    weights = Gru.initial(settings.shape, symbol_counts).flat
    n_slices = 2**settings.rounds - 1
    hashed = encoded.select("symbols", xxhash64("doc_id", "symbols").alias("draw"))
    for round_slices in (2**round_index for round_index in range(settings.rounds)):
        subset = hashed.filter(
            pmod("draw", lit(n_slices)).between(round_slices - 1, 2 * round_slices - 2)
        )
        n_shards = (
            int(symbol_counts.sum())
            * round_slices
            // n_slices
            // settings.tokens_per_shard
            + 1
        )
        sharded = subset.withColumn(
            "shard", pmod(xxhash64("draw"), lit(n_shards))
        ).repartition(2 * n_shards, "shard")
        weights = _train_round(
            sharded.sortWithinPartitions("shard", "draw"), weights, settings
        )
    return weights


def _train_round(
    shards: DataFrame, init_weights: np.ndarray, settings: LanguageModelSettings
) -> np.ndarray:
    """Train one model replica per shard, and average their parameters weighted by token count."""

    def train_replicas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for symbols in _shard_streams(batches, 4 * settings.tokens_per_shard):
            model = Gru(settings.shape, init_weights.copy())
            model.train(symbols, settings.rate, settings.window)
            yield pa.record_batch(
                {
                    "tokens": [len(symbols)],
                    "weights": arrays.to_list_array(model.flat, [0, len(init_weights)]),
                }
            )

    replicas = shards.mapInArrow(train_replicas, "tokens long, weights array<float>")
    mean = F.sum(col("weight").cast("double") * col("tokens")) / F.sum("tokens")
    averaged = (
        replicas.select("tokens", posexplode("weights").alias("place", "weight"))
        .groupBy("place")
        .agg(mean)
    )
    weights = averaged.toArrow().sort_by("place").column(1).to_numpy()
    return weights.astype(np.float32) if len(weights) else init_weights


def _shard_streams(
    batches: Iterator[pa.RecordBatch], max_tokens: int
) -> Iterator[np.ndarray]:
    """Yield each shard's concatenated documents. A shard skewed by a heavily duplicated row is split into chunks."""
    current_shard, stream = None, bytearray()
    for batch in batches:
        for shard, symbols in zip(
            batch["shard"].to_pylist(), batch["symbols"].to_pylist()
        ):
            if stream and (
                shard != current_shard or len(stream) >= max_tokens * _SYMBOL.itemsize
            ):
                yield np.frombuffer(stream, _SYMBOL)
                stream = bytearray()
            current_shard = shard
            stream += symbols
    if stream:
        yield np.frombuffer(stream, _SYMBOL)
