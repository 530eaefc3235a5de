"""Group near-duplicate documents with a MinHash LSH forest, verifying every match on the full shingle sets.

1. Documents with identical sets are matched directly, and only one representative is indexed in the forest.
2. Candidate pairs from the forest are verified, and the matches are merged into connected components.
3. In a dense bucket, each document is compared with only a few neighbours. If the bucket still spans several
   components, an exact prefix filter finds any matches between them. Documents that are already connected are never
   compared, so a group of a million duplicates costs about as much as a million pairs.
4. Variants of one text that fall just below the threshold would all collide in that filter on the original's shingles.
   They are instead filtered on their deviations from the original, which few of them share.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    desc,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    shiftleft,
    shiftrightunsigned,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyhouse.llm import arrays
from tallyhouse.llm.columns import text_or_empty
from tallyhouse.llm.components import connected_components, with_component
from tallyhouse.llm.lsh_forest import ForestSettings
from tallyhouse.llm.texts import Words, with_kernel
from tallyhouse.operators.bloom import KeyBloomFilter
from tallyhouse.operators.joins import skew_safe_join
from tallyhouse.operators.ranking import top_per_group
from tallyhouse.session import materialize, materialize_with_metrics

# A shingle is a hot key if more than this many components could anchor a match on it. Affects only performance.
_MAX_ANCHORS = 8


@dataclass(frozen=True)
class SimilaritySettings:
    """Documents match if the Jaccard similarity of their shingle sets is at least `min_percent`.

    A shingle is `shingle_words` consecutive words, split on ASCII whitespace with A to Z lowercased. A shorter text is
    one shingle, and a text without words has none. Shingles are identified by 64-bit hashes.
    """

    shingle_words: int = 5
    min_percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 1 <= self.min_percent <= 100:
            raise ValueError(
                "shingle_words must be positive, and min_percent from 1 to 100"
            )

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets."""
        words = Words.of(texts, fold_case=True)
        width = self.shingle_words
        lengths = np.diff(words.offsets)
        padding = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
        hashes = np.insert(
            words.distinct_hashes()[words.codes],
            np.repeat(words.offsets[1:], padding),
            0,
        )
        ends = np.cumsum(lengths + padding)
        partial_windows = (ends[lengths > 0, None] - np.arange(1, width)).ravel()
        shingles = arrays.mix64(
            np.delete(arrays.window_hashes(hashes, width), partial_windows)
        ).view(np.int64)

        offsets = arrays.lengths_to_offsets(
            np.maximum(lengths + padding - width + 1, 0)
        )
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_first = arrays.run_starts(shingles, arrays.segment_ids(offsets))
        return shingles[is_first], arrays.lengths_to_offsets(
            arrays.segment_sums(is_first, offsets)
        )


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    forest: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Assign each row to a near-duplicate group.

    Returns `doc_id`, `n_shingles`, `component_id` (the smallest id in the connected component) and `kept` (whether
    `doc_id` equals `component_id`).

    Null, empty and blank texts match nothing. Rows with the same `doc_id` are one document, which can match on any of
    their texts. A row with a null `doc_id` is not compared: it has no component and is kept. Other columns are ignored.
    """
    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    signatures = materialize(_compute_signatures(texts, similarity, forest))
    comparable = signatures.filter(isnotnull("doc_id") & (col("size") > 0))
    by_digest = comparable.groupBy("digest", "size", "signature")
    representatives = materialize(
        by_digest.agg(F.min("doc_id").alias("doc_id"), count("*").alias("rows"))
    )
    duplicate_digests = representatives.filter(col("rows") > 1).select(
        "digest", col("doc_id").alias("other_id")
    )
    exact_pairs = skew_safe_join(
        comparable.select("digest", "doc_id"), duplicate_digests, ["digest"]
    ).drop("digest")

    neighbours = materialize(forest.neighbours(representatives, similarity.min_percent))
    sets = _build_shingle_sets(
        texts,
        neighbours.select(explode(array("doc_id", "other_id")).alias("doc_id")),
        similarity,
    )
    components = connected_components(
        exact_pairs.union(
            _verify_candidate_pairs(_candidates(neighbours), sets, similarity)
        )
    )

    unresolved = sets.join(
        _find_docs_in_multi_component_buckets(neighbours, components),
        "doc_id",
        "left_semi",
    )
    components = _merge_linked_components(
        materialize(unresolved), components, similarity
    )

    labelled = with_component(
        signatures.select("doc_id", col("size").alias("n_shingles")), components
    )
    return labelled.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    forest: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Return the rows that `near_duplicate_groups` keeps, unchanged.

    Rows with the same `doc_id` are deduplicated to the first in `text` order. A Bloom filter lets rows that are
    definitely unaffected bypass the shuffle.
    """
    groups = near_duplicate_groups(docs, similarity, forest).filter(isnotnull("doc_id"))
    duplicate_ids = (
        groups.groupBy("doc_id", "kept")
        .count()
        .filter(~col("kept") | (col("count") > 1))
    )
    affected, metrics = materialize_with_metrics(duplicate_ids, ids=count("*"))
    key_filter = KeyBloomFilter.of(affected, "doc_id", metrics["ids"])

    keyed = docs.select(col("doc_id").cast("long"), struct("*").alias("doc"))
    content_order = [asc_nulls_last("doc.text"), col("doc").cast("string")]
    first_per_id = top_per_group(
        key_filter.suspects(keyed), ["doc_id"], content_order, 1
    )
    deduplicated = first_per_id.join(
        affected.filter(~col("kept")), "doc_id", "left_anti"
    )
    return key_filter.others(keyed).select("doc.*").union(deduplicated.select("doc.*"))


def _compute_signatures(
    texts: DataFrame, similarity: SimilaritySettings, forest: ForestSettings
) -> DataFrame:
    def kernel(block: pa.Array) -> tuple:
        shingles, offsets = similarity.shingle_sets(block)
        digests = [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(offsets.tolist())
        ]
        return np.diff(offsets), digests, forest.signatures(shingles, offsets)

    return with_kernel(
        texts, col("text"), kernel, "size long, digest binary, signature binary"
    ).drop("text")


def _build_shingle_sets(
    texts: DataFrame, ids: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Recompute `shingles` for the given ids. Storing them for all documents would take more space than the corpus."""
    unique_ids, metrics = materialize_with_metrics(ids.distinct(), ids=count("*"))
    selected = (
        KeyBloomFilter.of(unique_ids, "doc_id", metrics["ids"])
        .suspects(texts)
        .join(unique_ids, "doc_id", "left_semi")
    )

    def kernel(block: pa.Array) -> list[pa.Array]:
        return [arrays.to_list_array(*similarity.shingle_sets(block))]

    return materialize(
        with_kernel(
            selected.distinct(), col("text"), kernel, "shingles array<long>"
        ).drop("text")
    )


def _candidates(neighbours: DataFrame) -> DataFrame:
    """Select all pairs from sparse buckets, and each document's closest, farthest and a random neighbour in dense ones.

    The closest is the most likely match. The other two keep a large group from fragmenting into tight clusters.
    """
    non_null = neighbours.filter(isnotnull("other_id"))
    pair_hash = xxhash64("doc_id", "other_id")
    closeness = shiftleft("depth", 48) + shiftrightunsigned(pair_hash, 16)
    selected = array(
        max_by("other_id", closeness),
        min_by("other_id", closeness),
        min_by("other_id", pair_hash),
    )
    dense = (
        non_null.filter(isnotnull("crowd"))
        .groupBy("doc_id")
        .agg(selected.alias("picks"))
    )
    sparse = non_null.filter(isnull("crowd")).select("doc_id", "other_id")
    pairs = sparse.union(dense.select("doc_id", explode("picks")))
    return pairs.select(greatest(*pairs.columns), least(*pairs.columns))


def _verify_candidate_pairs(
    pairs: DataFrame, sets: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return the id pairs whose full shingle sets meet the Jaccard threshold.

    Put skewed ids in the second column. By the second join each row carries a shingle set, so Spark detects the skew
    from the partition size and splits the rows across tasks.
    """
    id_columns = "doc_id", "other_id"
    distinct_pairs = (
        pairs.toDF(*id_columns).filter(col("doc_id") != col("other_id")).distinct()
    )
    joined = distinct_pairs.join(sets, "doc_id").join(
        sets.toDF("other_id", "others"), "other_id"
    )
    overlap = size(array_intersect("shingles", "others")).cast("long")
    total_size = size("shingles").cast("long") + size("others")
    return joined.filter(
        (100 + similarity.min_percent) * overlap >= similarity.min_percent * total_size
    ).select(*id_columns)


def _find_docs_in_multi_component_buckets(
    neighbours: DataFrame, components: DataFrame
) -> DataFrame:
    members = neighbours.filter(isnotnull("crowd")).select("doc_id", "crowd")
    is_multi_component = (F.min("component_id") < F.max("component_id")).alias(
        "is_divided"
    )
    buckets = (
        with_component(members, components).groupBy("crowd").agg(is_multi_component)
    )
    return (
        skew_safe_join(members, buckets.filter("is_divided"), ["crowd"], "left_semi")
        .select("doc_id")
        .distinct()
    )


def _merge_linked_components(
    sets: DataFrame, components: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Merge all components connected by a match among the given shingle sets.

    Postings are first aggregated by shingle and component to prune whole components at once. For each candidate pair,
    the smaller component is compared with the larger one's best candidate, and with the rest only if that fails.
    """
    postings = _build_postings(sets, components, similarity)
    component_pairs, metrics = materialize_with_metrics(
        _find_candidate_component_pairs(postings), contacts=count("*")
    )
    if not metrics["contacts"]:
        return components

    size_filter = "size <= host.reach AND host.size <= reach"
    probes = materialize(
        skew_safe_join(postings, component_pairs, ["shingle", "component_id"]).filter(
            size_filter
        )
    )
    best_pairs = probes.select("doc_id", "host.best_id")
    components = connected_components(
        components.union(_verify_candidate_pairs(best_pairs, sets, similarity))
    )

    pending = probes.select(
        "shingle", "doc_id", "size", "reach", "host.component_id"
    ).filter("host.members > 1")
    relabelled = with_component(
        with_component(pending, components, name="own"),
        components,
        "component_id",
        "hosts",
    )
    unmerged, metrics = materialize_with_metrics(
        relabelled.filter("own != hosts"), visitors=count("*")
    )
    if not metrics["visitors"]:
        return components

    targets = postings.select(
        "shingle", "component_id", struct("doc_id", "size", "reach").alias("host")
    )
    candidates = skew_safe_join(targets, unmerged, ["shingle", "component_id"]).filter(
        size_filter
    )
    remaining_pairs = candidates.select("host.doc_id", "doc_id")
    return connected_components(
        components.union(_verify_candidate_pairs(remaining_pairs, sets, similarity))
    )


def _build_postings(
    sets: DataFrame, components: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Build an inverted index where matching documents share a `shingle`, each with `size` at most the other's `reach`.

    Documents connected by hot shingles form a cluster (`family`), and deviation postings replace their hot postings.
    """
    postings = materialize(
        with_component(_prefix_postings(sets, similarity), components)
    )
    anchor_count = count_distinct(
        when(col("reach") >= col("size"), col("component_id"))
    )
    by_shingle = postings.groupBy("shingle").agg(
        F.min("doc_id").alias("first_id"), anchor_count.alias("anchors")
    )
    hot_shingles, metrics = materialize_with_metrics(
        by_shingle.filter(col("anchors") > _MAX_ANCHORS), shingles=count("*")
    )
    if not metrics["shingles"]:
        return postings

    flagged = skew_safe_join(
        postings, hot_shingles.drop("anchors"), ["shingle"], "left"
    )
    hot_edges = flagged.filter(isnotnull("first_id")).select("doc_id", "first_id")
    clusters = with_component(
        sets.join(hot_edges, "doc_id", "left_semi"),
        connected_components(hot_edges),
        name="family",
    )
    deviations = with_component(
        _deviation_postings(materialize(clusters), similarity), components
    )
    return materialize(
        flagged.filter(isnull("first_id")).drop("first_id").unionByName(deviations)
    )


def _prefix_postings(sets: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Build prefix filter postings (Xiao et al., WWW 2008).

    A shingle is indexed if it could be the rarest one that the document shares with a match. Only it and more frequent
    shingles can then be shared, which bounds the match's size by `reach`. Widely quoted passages sort last, so they
    are indexed only for documents that contain little else.
    """
    ranked = _rank_shingles(sets.withColumn("size", size("shingles").cast("long")))
    max_match_size = floor(
        col("overlap") * (100 + similarity.min_percent) / similarity.min_percent
    ) - col("size")
    in_prefix = 100 * col("overlap") >= similarity.min_percent * col("size")
    return ranked.filter(in_prefix).select(
        "shingle", "doc_id", "size", max_match_size.alias("reach")
    )


def _deviation_postings(sets: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Build postings for each set's deviations: its symmetric difference from the centroid of its cluster (`family`).

    The centroid contains the shingles found in a majority of the cluster's sets. Two sets differ in exactly as many
    shingles as their deviations do. Here `size` is the amount by which a set's deviations exceed its share of the
    difference allowed for a match, and only shared deviations can offset the two sizes. Each set is also indexed under
    its cluster id, which pairs sets close enough to the centroid to match without a shared deviation.
    """
    cluster_sizes = sets.groupBy("family").agg(count("*").alias("members"))
    shingle_counts = (
        sets.select("family", explode("shingles").alias("shingle"))
        .groupBy("family", "shingle")
        .count()
    )
    majority = skew_safe_join(shingle_counts, cluster_sizes, ["family"]).filter(
        2 * col("count") > col("members")
    )
    # The collected list is bounded: a centroid is less than twice the size of its cluster's average set.
    centroids = majority.groupBy("family").agg(collect_list("shingle").alias("centre"))

    centroid = coalesce("centre", array())
    deviations = concat(
        array_except("shingles", centroid), array_except(centroid, "shingles")
    )
    weight, tolerance = (
        lit(100 + sign * similarity.min_percent).cast("long") for sign in (1, -1)
    )
    deviation_sets = materialize(
        skew_safe_join(sets, centroids, ["family"], "left").select(
            "doc_id",
            "family",
            (weight * size(deviations) - tolerance * size("shingles")).alias("size"),
            transform(deviations, lambda shingle: xxhash64("family", shingle)).alias(
                "shingles"
            ),
        )
    )
    zero_overlap = deviation_sets.select(
        xxhash64("family").alias("shingle"), "doc_id", "size", lit(0).alias("overlap")
    )
    ranked = _rank_shingles(deviation_sets).unionByName(zero_overlap)
    return ranked.select(
        "shingle",
        "doc_id",
        "size",
        (2 * weight * col("overlap") - col("size")).alias("reach"),
    )


def _rank_shingles(sets: DataFrame) -> DataFrame:
    """Rank each set's shingles by descending frequency, dropping those that occur in only one set.

    The rank, `overlap`, is the maximum overlap with a set that shares no rarer shingle.
    """
    versioned = sets.withColumn("version", F.hash("shingles"))
    exploded = versioned.select(
        "doc_id", "version", "size", explode("shingles").alias("shingle")
    )
    repeated = exploded.groupBy("shingle").count().filter(col("count") > 1)
    frequency_window = Window.partitionBy("doc_id", "version").orderBy(
        desc("count"), "shingle"
    )
    overlap = row_number().over(frequency_window).cast("long")
    return skew_safe_join(exploded, repeated, ["shingle"]).select(
        "shingle", "doc_id", "size", overlap.alias("overlap")
    )


def _find_candidate_component_pairs(postings: DataFrame) -> DataFrame:
    """For each `shingle` and `component_id`, return a summary (`host`) of every larger component it may match."""
    slack = col("reach") - col("size")
    summary = struct(
        count("*").alias("members"),
        "component_id",
        F.min("size").alias("size"),
        F.max("reach").alias("reach"),
        F.max(slack).alias("slack"),
        F.max(struct(slack, "doc_id"))["doc_id"].alias("best_id"),
    )
    summaries = (
        postings.groupBy("shingle", "component_id")
        .agg(summary.alias("cell"))
        .drop("component_id")
    )
    # The smaller set in a match always has `reach` >= `size`, making it an anchor. Two anchors are paired only once.
    anchors = summaries.filter("cell.slack >= 0").toDF("shingle", "anchor")
    candidates = summaries.join(anchors, "shingle").filter(
        "(cell.slack < 0 OR cell.component_id < anchor.component_id)"
        " AND cell.size <= anchor.reach AND anchor.size <= cell.reach"
    )
    smaller = least("cell", "anchor")
    larger = greatest("cell", "anchor")
    return candidates.select(
        "shingle", smaller["component_id"].alias("component_id"), larger.alias("host")
    )
