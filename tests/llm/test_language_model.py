"""Tests for the GRU against its reference equations, and for scoring against unigram counts and held-out text."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.llm import arrays, queries
from tallyhouse.llm.gru import END, Gru, GruShape
from tallyhouse.llm.language_model import LanguageModelSettings, score_documents
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    load_texts,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, get_data_dir, frame, rows

MODEL_SHAPE = GruShape(hidden=3, classes=2, members=3)
BASE_COLUMNS = (
    "doc_id",
    "held_out",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
)


@pytest.fixture
def network():
    return Gru(
        MODEL_SHAPE, np.random.default_rng(0).normal(size=len(Gru(MODEL_SHAPE).flat))
    )


def score_tokens_sequentially(network, symbols):
    state = np.zeros(MODEL_SHAPE.hidden)
    previous = END
    log_likelihood = 0.0
    for symbol in symbols:
        input_proj = network.inputs[:, previous]
        hidden_proj = state @ network.recurrent
        update_gate, reset_gate = 1 / (1 + np.exp(-(input_proj + hidden_proj)[:2]))
        state = update_gate * state + (1 - update_gate) * np.tanh(
            input_proj[2] + reset_gate * hidden_proj[2]
        )
        class_id, member_id = divmod(symbol, MODEL_SHAPE.members)
        class_scores = np.exp(state @ network.class_weights + network.class_bias)
        member_scores = np.exp(
            state @ network.member_weights[class_id] + network.member_bias[class_id]
        )
        log_likelihood += math.log(
            class_scores[class_id]
            / class_scores.sum()
            * member_scores[member_id]
            / member_scores.sum()
        )
        previous = symbol
    return log_likelihood


def compute_unigram_baseline(docs, is_held_out):
    tokenized_docs = [
        (doc_id, [*split_words(text, fold_case=True), None]) for doc_id, text in docs
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if not is_held_out(doc_id)
        for token in tokens
    )
    total = counts.total()
    for doc_id, tokens in tokenized_docs:
        score = math.fsum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        yield doc_id, is_held_out(doc_id), len(tokens), sum(
            token in counts for token in tokens
        ), total, score


def test_batched_scores_match_sequential_scores_for_any_document_length(network):
    rng = np.random.default_rng(1)
    docs = [
        np.append(rng.integers(1, 6, size), END).astype(np.uint16)
        for size in (0, 5, 9000, 0, 40, 5)
    ]
    scores = network.log_likelihoods(
        np.concatenate(docs), arrays.lengths_to_offsets([len(doc) for doc in docs])
    )
    assert scores == pytest.approx(
        [score_tokens_sequentially(network, doc) for doc in docs]
    )


def test_gradient_matches_finite_differences(network):
    symbols = np.array([3, 1, 5, END, 2, END, 4, 4, 1, 2, 3, END], np.uint16)
    inputs = np.roll(symbols, 1).reshape(2, 6).T
    targets = symbols.reshape(2, 6).T

    def compute_loss(params):
        return (
            -Gru(MODEL_SHAPE, params)
            .log_likelihoods(symbols, np.array([0, 4, 6, 12]))
            .sum()
            / 12
        )

    deltas = 1e-6 * np.eye(len(network.flat))
    numerical_grad = [
        (compute_loss(network.flat + delta) - compute_loss(network.flat - delta)) / 2e-6
        for delta in deltas
    ]
    assert network.gradient(np.ones((2, 3)), inputs, targets)[0] == pytest.approx(
        numerical_grad, abs=1e-7
    )


def test_edge_case_counts_are_exact_when_vocabulary_exceeds_broadcast_limit(
    spark, as_if_large
):
    input_rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, *(generate_text(30, seed % 20) for seed in range(50))]
        )
    )
    input_rows += [input_rows[-1], (None, "the end")]
    docs = with_conflicting_columns(
        frame(spark, "doc_id long, text string", input_rows),
        "held_out",
        "score",
        "symbols",
    )
    scores = score_documents(
        docs, col("doc_id") % 3 == 0, LanguageModelSettings(rounds=1, broadcast_words=5)
    )
    assert_same_rows(
        rows(scores, *BASE_COLUMNS),
        compute_unigram_baseline(
            input_rows, lambda doc_id: doc_id is not None and doc_id % 3 == 0
        ),
    )
    assert all(-math.inf < score < 0 for (score,) in rows(scores, "score"))


def test_learns_word_order_across_shards_regardless_of_partitioning(spark):
    words = "one two three four five six seven".split()
    texts = [
        " ".join(words * 4),
        " ".join(words[::-1] * 4),
        *(" ".join(words * (9 + i % 5)) for i in range(300)),
    ]
    docs = documents(spark, texts)
    settings = LanguageModelSettings(rounds=2, tokens_per_shard=5000)
    runs = [
        rows(
            score_documents(
                docs.repartition(num_partitions), col("doc_id") < 2, settings
            ),
            "doc_id",
            "score",
        )
        for num_partitions in (1, 3)
    ]
    (_, forward_score), (_, reversed_score) = runs[0][:2]
    assert forward_score > -8 and reversed_score < -30
    assert dict(runs[1]) == pytest.approx(dict(runs[0]), rel=1e-4)


def test_scoring_handles_empty_training_set(spark):
    settings = LanguageModelSettings(rounds=1)
    docs = documents(spark, ["a b"])
    assert rows(score_documents(docs, lit(True), settings), *BASE_COLUMNS) == [
        (0, True, 3, 0, 0, 0.0)
    ]
    assert score_documents(docs.limit(0), lit(False), settings).count() == 0


def test_query_outperforms_unigram_baseline_on_held_out_documents(spark):
    scores = queries.language_model_scores(spark, get_data_dir("sf0.01")).collect()
    expected = compute_unigram_baseline(
        load_texts("sf0.01").items(), lambda doc_id: zlib.crc32(b"%d" % doc_id) % 7 == 2
    )
    assert_same_rows(
        [tuple(row[name] for name in BASE_COLUMNS) for row in scores], expected
    )
    held_out = [row for row in scores if row.held_out]
    assert sum(row.score > row.base_score for row in held_out) > 0.9 * len(held_out)
