"""Filter low-quality documents with weak supervision, weighting each rule's vote by its estimated accuracy.

Unlike a chain of hard filters, this keeps a document that fails one rule but passes the others.
The rules use text statistics rather than word lists, so they apply to any whitespace-delimited language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, struct, try_divide, when

from tallyhouse.llm import arrays
from tallyhouse.llm.columns import columns_except, text_or_empty
from tallyhouse.llm.texts import Words, with_kernel
from tallyhouse.llm.weak_supervision import AGAINST, LabelModel, probability, vote
from tallyhouse.session import materialize

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

SYMBOLS = "#*$%&|<>"
SENTENCE_ENDS = ".!?\"')]:;»”’。！？؟।"

SIGNALS = {
    "n_words": "words, which are runs of anything but ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among SYMBOLS",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in some window of REPEAT_WINDOW words that the text has more than once",
    "n_lines": "lines with a word",
    "n_ended_lines": "lines that end in one of SENTENCE_ENDS",
    "n_teaser_lines": "lines that end in an ellipsis",
    "n_digits": "digits 0 to 9",
    "n_exclamations": "exclamation marks",
    "n_plain_words": "words of letters alone",
    "n_short_words": "plain words of up to three letters, not in capitals, as most function words are",
    "n_capital_words": "words of several characters whose letters are all capitals",
    "n_top_word": "occurrences of the text's most frequent word",
}


@dataclass(frozen=True)
class Rule:
    """Labeling function on the signal ratio `part / whole`: positive within `good`, negative outside `tolerable`.

    It abstains in between, or if the denominator is below `evidence`.
    """

    name: str
    part: str
    whole: str
    good: tuple[float, float]
    tolerable: tuple[float, float]
    evidence: int = MIN_WORDS

    def cast(self) -> Column:
        """Return the rule's vote, computed from a document's signal columns."""
        ratio = when(
            col(self.whole) >= self.evidence, try_divide(self.part, self.whole)
        )
        return vote(ratio.between(*self.good), ~ratio.between(*self.tolerable))


RULES = (
    Rule("word_length", "word_chars", "n_words", good=(3.5, 7), tolerable=(2.5, 12)),
    Rule("symbols", "n_symbols", "n_words", good=(0, 0.02), tolerable=(0, 0.1)),
    Rule(
        "digits",
        "n_digits",
        "word_chars",
        good=(0, 0.1),
        tolerable=(0, 0.4),
        evidence=100,
    ),
    Rule(
        "exclamations", "n_exclamations", "n_words", good=(0, 0.05), tolerable=(0, 0.25)
    ),
    Rule("capitals", "n_capital_words", "n_words", good=(0, 0.1), tolerable=(0, 0.4)),
    Rule("plain_words", "n_plain_words", "n_words", good=(0.7, 1), tolerable=(0.5, 1)),
    Rule(
        "function_words",
        "n_short_words",
        "n_words",
        good=(0.15, 0.7),
        tolerable=(0.06, 0.9),
        evidence=20,
    ),
    Rule("top_word", "n_top_word", "n_words", good=(0, 0.15), tolerable=(0, 0.3)),
    Rule(
        "repeated_phrases",
        "n_repeat_words",
        "n_words",
        good=(0, 0.1),
        tolerable=(0, 0.3),
    ),
    Rule(
        "repeated_lines",
        "n_dup_lines",
        "n_lines",
        good=(0, 0.1),
        tolerable=(0, 0.5),
        evidence=3,
    ),
    Rule(
        "ended_lines",
        "n_ended_lines",
        "n_lines",
        good=(0.9, 1),
        tolerable=(0.3, 1),
        evidence=3,
    ),
    Rule(
        "teaser_lines",
        "n_teaser_lines",
        "n_lines",
        good=(0, 0.1),
        tolerable=(0, 0.5),
        evidence=3,
    ),
)


def compute_signals(docs: DataFrame) -> DataFrame:
    """Add or replace the `SIGNALS` columns, computed over the full `text`. All counts are zero for null text."""
    return with_kernel(
        docs,
        text_or_empty(),
        _compute_block_signals,
        ", ".join(f"{name} long" for name in SIGNALS),
    )


def fit_rules(signals_df: DataFrame, rules: tuple[Rule, ...] = RULES) -> LabelModel:
    """Estimate each rule's sensitivity and specificity from the counts of vote patterns (at most 3^len(rules)).

    The prior assumes that high-quality documents pass nearly every rule and low-quality ones still pass most.
    """
    patterns = (
        signals_df.groupBy(array(*(rule.cast() for rule in rules)).alias("votes"))
        .count()
        .toArrow()
    )
    votes = (
        patterns["votes"].combine_chunks().flatten().to_numpy().reshape(-1, len(rules))
    )
    order = np.lexsort(votes.T)
    prior = LabelModel(
        0.8,
        sensitivity=np.full(len(rules), 0.95),
        specificity=np.full(len(rules), 0.35),
    )
    return prior.fitted(votes[order], patterns["count"].to_numpy()[order], anchor=0.01)


def judge(
    signals_df: DataFrame,
    model: LabelModel,
    rules: tuple[Rule, ...] = RULES,
    threshold: float = 0.5,
) -> DataFrame:
    """Add or replace `base_failed`, `kept`, `quality` (posterior probability) and `objections` (failed rule names).

    A document with fewer than `MIN_WORDS` words, or more than `MAX_REPEAT_PERCENT` of them in repeated n-grams, is
    marked `base_failed` and rejected regardless of the votes. Others are kept if `quality` is at least `threshold`.
    """
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    votes = [rule.cast() for rule in rules]
    failed_rules = array_compact(
        array(*(when(label == AGAINST, rule.name) for label, rule in zip(votes, rules)))
    )
    scored_df = signals_df.withColumns(
        {"base_failed": base_failed, "quality": probability(model.log_odds(votes))}
    )
    is_kept = ~col("base_failed") & (col("quality") >= threshold)
    other_cols = columns_except(
        signals_df, ["base_failed", "kept", "quality", "objections"]
    )
    return scored_df.select(
        *other_cols,
        "base_failed",
        is_kept.alias("kept"),
        "quality",
        failed_rules.alias("objections"),
    )


def assess_quality(
    docs: DataFrame, rules: tuple[Rule, ...] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Compute signals, fit the label model, and return each row's `doc_id`, signals and quality results.

    Null and empty texts fail the base check. Duplicate rows are preserved and each contributes to the fit. A null
    `doc_id` passes through, and other columns are ignored.
    """
    signals_df = materialize(
        compute_signals(docs.select("doc_id", "text")).drop("text")
    )
    return judge(signals_df, fit_rules(signals_df, rules), rules, threshold)


def drop_low_quality(
    docs: DataFrame, rules: tuple[Rule, ...] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that pass `assess_quality`, unchanged. The texts are scanned twice and never shuffled."""
    signals_df = compute_signals(docs.select(struct("*").alias("doc"), "text"))
    model = fit_rules(compute_signals(docs.select("text")), rules)
    return judge(signals_df, model, rules, threshold).filter("kept").select("doc.*")


def _compute_block_signals(texts: pa.Array) -> list[np.ndarray]:
    signals = _word_signals(Words.of(texts, fold_case=False)) | _line_signals(texts)
    return [signals[name] for name in SIGNALS]


def _word_signals(words: Words) -> dict[str, np.ndarray]:
    lengths = pc.utf8_length(words.distinct).to_numpy()
    is_alpha, is_upper = (
        np.asarray(predicate(words.distinct))
        for predicate in (pc.utf8_is_alpha, pc.utf8_is_upper)
    )
    vocab_bytes, vocab_offsets = arrays.unpack(words.distinct)

    def count_chars(characters: str) -> np.ndarray:
        byte_mask = np.isin(np.arange(256), list(characters.encode()))
        return words.total(
            arrays.segment_sums(byte_mask.take(vocab_bytes), vocab_offsets)
        )

    row_ids = arrays.segment_ids(words.offsets)
    return {
        "n_words": np.diff(words.offsets),
        "word_chars": words.total(lengths),
        "n_symbols": count_chars(SYMBOLS),
        "n_digits": count_chars("0123456789"),
        "n_exclamations": count_chars("!"),
        "n_plain_words": words.total(is_alpha),
        "n_short_words": words.total(is_alpha & ~is_upper & (lengths <= 3)),
        "n_capital_words": words.total(is_upper & (lengths > 1)),
        "n_repeat_words": arrays.segment_sums(
            _in_repeated_window(words, row_ids), words.offsets
        ),
        "n_top_word": _top_counts(row_ids << 32 | words.codes, len(words.offsets) - 1),
    }


def _in_repeated_window(words: Words, row_ids: np.ndarray) -> np.ndarray:
    starts = np.flatnonzero(words.remaining() >= REPEAT_WINDOW)
    ngram_hashes = arrays.window_hashes(
        arrays.mix64(row_ids << 32 | words.codes), REPEAT_WINDOW
    )[starts]
    sorted_hashes = np.sort(ngram_hashes)
    is_repeated = np.asarray(
        pc.is_in(
            ngram_hashes,
            value_set=pa.array(sorted_hashes[~arrays.run_starts(sorted_hashes)]),
        )
    )
    in_repeated_ngram = np.zeros(len(row_ids), bool)
    in_repeated_ngram[starts[is_repeated, None] + np.arange(REPEAT_WINDOW)] = True
    return in_repeated_ngram


def _top_counts(row_word_keys: np.ndarray, row_count: int) -> np.ndarray:
    sorted_keys = np.sort(row_word_keys)
    run_starts = np.flatnonzero(arrays.run_starts(sorted_keys))
    max_counts = np.zeros(row_count, np.int64)
    np.maximum.at(
        max_counts,
        sorted_keys[run_starts] >> 32,
        np.diff(run_starts, append=len(sorted_keys)),
    )
    return max_counts


def _line_signals(texts: pa.Array) -> dict[str, np.ndarray]:
    split = pc.split_pattern(texts, "\n")
    lines = split.flatten()
    offsets = split.offsets.to_numpy()
    trimmed = pc.ascii_rtrim_whitespace(lines)
    has_word = pc.binary_length(trimmed).to_numpy() > 0
    is_duplicate = np.ones(len(lines), bool)
    row_line_keys = (
        arrays.segment_ids(offsets) << 32
        | pc.dictionary_encode(lines).indices.to_numpy()
    )
    is_duplicate[np.unique(row_line_keys, return_index=True)[1]] = False
    ends_with_punct = pc.is_in(
        pc.utf8_slice_codeunits(trimmed, -1), value_set=pa.array(list(SENTENCE_ENDS))
    )
    ends_with_ellipsis = pc.or_(
        pc.ends_with(trimmed, "..."), pc.ends_with(trimmed, "…")
    )
    return {
        "n_lines": arrays.segment_sums(has_word, offsets),
        "n_dup_lines": arrays.segment_sums(has_word & is_duplicate, offsets),
        "n_ended_lines": arrays.segment_sums(np.asarray(ends_with_punct), offsets),
        "n_teaser_lines": arrays.segment_sums(np.asarray(ends_with_ellipsis), offsets),
    }
