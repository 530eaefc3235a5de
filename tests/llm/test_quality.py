"""Test quality signals against a Python reference, and the label model against held-out labels."""

import re
from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm import quality, queries
from tallyhouse.llm.weak_supervision import LabelModel
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    generate_text,
    load_texts,
    with_conflicting_columns,
    split_words,
)
from tests.support import get_data_dir, frame, rows

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_base_signals(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_edge_case_signals_match_python_reference(spark):
    boundary_texts = [
        " ".join([*"abcde", *generate_words(filler_count, 1), *"abcde"])
        for filler_count in (39, 40)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        "a b c d e",
        "a b c d e",
        "a a a a a a",
        "x\n \nx\n \nx \nX\nx",
        "<a> #1 50%",
    ]
    assessed_df = quality.assess_quality(
        with_conflicting_columns(documents(spark, texts), "n_words", "kept")
    )
    assert rows(assessed_df, "doc_id", *BASE_COLUMNS) == [
        (doc_id, *compute_base_signals(text)) for doc_id, text in enumerate(texts)
    ]


def test_expectation_maximization_recovers_labeling_function_accuracies():
    rng = np.random.default_rng(0)
    sensitivity = np.array([0.95, 0.9, 0.7, 0.99, 0.6])
    specificity = np.array([0.9, 0.6, 0.8, 0.3, 0.6])
    true_labels = rng.random((50_000, 1)) < 0.7
    is_correct = rng.random((50_000, 5)) < np.where(
        true_labels, sensitivity, specificity
    )
    votes = np.where(is_correct == true_labels, 1, -1) * (rng.random((50_000, 5)) < 0.8)
    prior = LabelModel(0.5, np.full(5, 0.7), np.full(5, 0.7))
    model = prior.fitted(*np.unique(votes, axis=0, return_counts=True), anchor=0.001)
    assert model.prevalence == pytest.approx(0.7, abs=0.02)
    assert np.r_[model.sensitivity, model.specificity] == pytest.approx(
        np.r_[sensitivity, specificity], abs=0.03
    )


def test_drops_low_quality_documents_but_tolerates_one_negative_vote(spark):
    clean_texts = [generate_text(60 + seed, seed) for seed in range(60)]
    symbol_heavy_text = generate_text(120, 99) + "\nThe prices " + "$" * 30 + " vary."
    words = generate_words(80, 7)
    low_quality_texts = [
        " | ".join(words),
        "### ".join(words),
        generate_text(90, 98).upper(),
        " ".join(map(str, range(1000, 1100))),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*clean_texts, symbol_heavy_text, *low_quality_texts, None]),
        "kept",
        "quality",
        "n_words",
    )
    assert quality.assess_quality(docs).filter("doc_id = 60").first().objections == [
        "symbols"
    ]
    filtered_df = quality.drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert rows(filtered_df) == rows(docs.filter("doc_id <= 60"))


def test_preserves_clean_corpus_with_duplicates_and_handles_empty_input(spark):
    docs = frame(
        spark,
        "doc_id long, text string",
        [(seed or None, generate_text(12 + seed, seed)) for seed in range(80)] * 2,
    )
    assert quality.drop_low_quality(docs).count() == 160
    assert quality.assess_quality(docs.limit(0)).count() == 0


def test_quality_query_agrees_with_held_out_labels(spark):
    data_dir = get_data_dir("sf0.01")
    verdicts = queries.quality_verdicts(spark, data_dir)
    expected = [
        (doc_id, *compute_base_signals(text))
        for doc_id, text in load_texts("sf0.01").items()
    ]
    assert rows(verdicts, "doc_id", *BASE_COLUMNS) == expected
    assert verdicts.filter("base_failed AND kept").count() == 0

    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    predictions_df = verdicts.filter("NOT base_failed").drop("quality")
    confusion_matrix = Counter(
        rows(predictions_df.join(labels, "doc_id"), "quality", "kept")
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
