"""Detect and mask PII with weak supervision, using only built-in Spark functions.

Regexes generate candidate spans, and labelers vote on them. A first pass over the corpus counts the vote combinations,
from which expectation-maximisation estimates each labeler's reliability for each PII kind. The posteriors train a
logistic span classifier, which is applied in a second pass. All text processing is per row, so text is never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_join,
    array_max,
    array_prepend,
    col,
    concat,
    exists,
    flatten,
    from_json,
    greatest,
    inline,
    left,
    lit,
    log2,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
    zip_with,
)

from tallyhouse.llm import pii_labelers
from tallyhouse.llm.columns import text_or_empty, with_fields
from tallyhouse.llm.pii_labelers import CONTEXT_CHARS, KINDS, LABELERS, TRAITS, PiiKind
from tallyhouse.llm.weak_supervision import (
    AGAINST,
    FOR,
    LabelModel,
    fit_logistic,
    probability,
)

CERTAIN_KINDS = tuple(kind.name for kind in KINDS if kind.certain)


@dataclass(frozen=True)
class SpanModel:
    """Labeler reliabilities and final classifier weights, keyed by PII kind."""

    reliabilities: dict[str, LabelModel]
    weights: dict[str, list[float]]


def fit_span_model(docs: DataFrame) -> SpanModel:
    """Fit the model on all candidate spans in `docs`.

    At most 3,888 counts per kind are collected to the driver, one per feature vector. Each classifier is also trained
    on every vote combination with a small weight, so it follows the label model on combinations absent from the corpus.
    """
    candidates = docs.select(inline(_candidates(text_or_empty())))
    feature_counts = sorted(candidates.groupBy("kind", "features").count().collect())
    sensitivity, specificity = np.array(list(LABELERS.values())).T
    synthetic_features = _all_vote_features()
    model = SpanModel({}, {})
    for kind_id, kind in enumerate(KINDS):
        kind_rows = [row for row in feature_counts if row["kind"] == kind_id]
        features = np.array(
            [*(row["features"] for row in kind_rows), *synthetic_features], float
        )
        counts = np.array(
            [row["count"] for row in kind_rows] + [0] * len(synthetic_features)
        )
        votes_for, votes_against = np.hsplit(features[:, : 2 * len(LABELERS)], 2)
        label_model = LabelModel(kind.prevalence, sensitivity, specificity).fitted(
            votes_for - votes_against, counts, 0.05
        )
        soft_labels = label_model.posterior(votes_for - votes_against)
        model.reliabilities[kind.name] = label_model
        model.weights[kind.name] = fit_logistic(
            features, soft_labels, counts + 0.05, ridge=0.01
        ).tolist()
    return model


def find_spans(docs: DataFrame, model: SpanModel, threshold: float = 0.5) -> DataFrame:
    """Add or replace `spans`, the PII detected in the full `text`, sorted by kind (in `KINDS` order) and then by start.

    Each span has `kind`, `start` and `end` in code points (zero-based, end exclusive), `byte_start`, `byte_end` and
    `probability`. Spans of `CERTAIN_KINDS` are always included and may overlap. Any other span needs a positive vote
    and a probability of at least `threshold`, and must not be contained in another span.

    A null or empty text has no spans. Rows are processed independently, even duplicates. Other columns pass through.
    """
    weights = from_json(
        lit(str([model.weights[kind.name] for kind in KINDS])), "array<array<double>>"
    )
    kind_names = lit([kind.name for kind in KINDS])

    def score_span(span: Column) -> Column:
        terms = zip_with(
            span["features"],
            weights[span["kind"]],
            lambda feature, weight: feature * weight,
        )
        score = probability(aggregate(terms, lit(0.0), lambda acc, term: acc + term))
        has_positive_vote = array_contains(
            F.slice(span["features"], 1, len(LABELERS)), 1
        )
        return span.withField(
            "probability", when(_is_certain(span), 1.0).when(has_positive_vote, score)
        )

    def to_output_struct(span: Column) -> Column:
        fields = "start", "end", "byte_start", "byte_end", "probability"
        return struct(
            kind_names[span["kind"]].alias("kind"),
            *(span[name].alias(name) for name in fields),
        )

    scored = transform(_candidates(text_or_empty()), score_span)
    accepted = F.filter(scored, lambda span: span["probability"] >= threshold)
    outermost = F.filter(
        _sort_spans(accepted),
        lambda span: _is_certain(span) | (span.byte_end > span.covered),
    )
    return with_fields(
        docs,
        struct(transform(sort_array(outermost), to_output_struct).alias("spans")),
        ["spans"],
    )


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span in the text with a label such as `[EMAIL]`. Overlapping spans share the first one's label."""

    def apply_masks(text_bytes: Column) -> Column:
        def mask_segment(span: Column) -> Column:
            gap = substring(
                text_bytes, span["covered"] + 1, span["byte_start"] - span["covered"]
            ).cast("string")
            labelled = concat(gap, lit("["), upper(span["kind"]), lit("]"))
            return when(span["byte_start"] >= span["covered"], labelled)

        suffix = substring(
            text_bytes, array_max(spans["byte_end"]) + 1, F.length(text_bytes)
        ).cast("string")
        return concat(
            array_join(transform(_sort_spans(spans), mask_segment), ""), suffix
        )

    return when(
        size(spans) > 0,
        _evaluate_once(make_valid_utf8(text).cast("binary"), apply_masks),
    ).otherwise(text)


def mask_personal_data(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Fit the model on `docs` and mask all detected spans in `text`. Null texts and texts without PII are unchanged."""
    with_spans = find_spans(
        docs.select(struct("*").alias("doc"), "text"), fit_span_model(docs), threshold
    )
    return with_spans.select(
        inline(
            array(col("doc").withField("text", mask_spans(col("text"), col("spans"))))
        )
    )


def _candidates(text: Column) -> Column:
    """Return candidate spans with their `features`: positive votes, negative votes, traits and an intercept term."""

    def with_features(span: Column) -> Column:
        def one_hot(votes: Column) -> Column:
            return concat(
                *(
                    transform(votes, lambda vote: vote == label)
                    for label in (FOR, AGAINST)
                )
            )

        traits = (span[field].rlike(pattern) for field, pattern in TRAITS.values())
        flags = concat(
            _evaluate_once(array(*pii_labelers.votes(span)), one_hot),
            array(*traits, lit(True)),
        )
        return span.withField("features", flags.cast("array<int>"))

    spans = flatten(transform(_evaluate_once(text, _find_candidates), _locate_matches))
    checked = transform(
        spans, lambda span: span.withField("passes", pii_labelers.passes_check(span))
    )
    eligible = F.filter(
        checked, lambda span: ~(_is_certain(span) & span["passes"].eqNullSafe(False))
    )
    return transform(eligible, with_features)


def _find_candidates(text: Column) -> Column:
    """Return the regex matches (`values`) and surrounding text (`gaps`) for each kind with at least one match."""

    def match_kind(kind_id: int, kind: PiiKind, has_digit: Column) -> Column:
        prefilter = (
            exists(lit(list(kind.needs)), lambda marker: text.contains(marker))
            if kind.needs
            else has_digit
        )
        matches = struct(
            lit(kind_id).alias("kind"),
            regexp_extract_all(text, lit(kind.pattern), 0).alias("values"),
            split(text, kind.pattern).alias("gaps"),
        )
        return when(prefilter & text.rlike(kind.pattern), matches)

    def match_all_kinds(has_digit: Column) -> Column:
        return array_compact(
            array(
                *(
                    match_kind(kind_id, kind, has_digit)
                    for kind_id, kind in enumerate(KINDS)
                )
            )
        )

    return _evaluate_once(text.rlike("[0-9]"), match_all_kinds)


def _locate_matches(matches: Column) -> Column:
    """Return each match with its offsets and context. End offsets are cumulative sums of gap and match lengths."""
    values, gaps = matches["values"], matches["gaps"]

    def compute_ends(length: Callable[[Column], Column]) -> Column:
        return _prefix_scan(
            transform(values, lambda value, i: length(gaps[i]) + length(value)),
            lambda a, b: a + b,
        )

    def build_span(end: Column, i: Column) -> Column:
        return struct(
            matches["kind"].alias("kind"),
            (end["chars"] - F.length(values[i])).alias("start"),
            end["chars"].alias("end"),
            (end["bytes"] - octet_length(values[i])).alias("byte_start"),
            end["bytes"].alias("byte_end"),
            values[i].alias("value"),
            right(gaps[i], lit(CONTEXT_CHARS)).alias("before"),
            left(gaps[i + 1], lit(CONTEXT_CHARS)).alias("after"),
        )

    ends = zip_with(
        compute_ends(F.length),
        compute_ends(octet_length),
        lambda a, b: struct(a.alias("chars"), b.alias("bytes")),
    )
    return transform(ends, build_span)


def _sort_spans(spans: Column) -> Column:
    """Sort spans by start, longest first, and add `covered`: the maximum `byte_end` of the preceding spans."""

    def with_covered(sorted_spans: Column) -> Column:
        covered = F.slice(
            array_prepend(_prefix_scan(sorted_spans["byte_end"], greatest), 0),
            1,
            size(sorted_spans),
        )
        return zip_with(
            sorted_spans,
            covered,
            lambda span, offset: span.withField("covered", offset),
        )

    keyed = transform(
        spans, lambda span: struct(span["start"], -span["end"], span.alias("span"))
    )
    return _evaluate_once(sort_array(keyed)["span"], with_covered)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan. Doubling the stride takes O(n log n), whereas appending would take O(n^2)."""

    def scan_step(acc: Column, power: Column) -> Column:
        stride = F.pow(2, power).cast("int")
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(initial: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(initial) + 1).cast("int")), initial, scan_step
        )

    return _evaluate_once(values.cast("array<int>"), scan)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once however often `func` references it."""
    return transform(array(value), func)[0]


def _is_certain(span: Column) -> Column:
    return span["kind"].isin(
        [kind_id for kind_id, kind in enumerate(KINDS) if kind.certain]
    )


def _all_vote_features() -> np.ndarray:
    votes = np.indices([3] * len(LABELERS)).reshape(len(LABELERS), -1).T - 1
    no_traits = np.zeros((len(votes), len(TRAITS)))
    return np.column_stack(
        [votes == FOR, votes == AGAINST, no_traits, np.ones(len(votes))]
    )
