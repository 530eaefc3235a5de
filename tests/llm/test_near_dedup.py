"""Test near-duplicate detection against all-pairs comparison, including oversized LSH forest leaves."""

import random
from itertools import combinations, pairwise

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from tallyhouse.llm import near_dedup, queries, queries_sql
from tallyhouse.llm.components import connected_components, with_component
from tallyhouse.llm.lsh_forest import ForestSettings
from tallyhouse.llm.near_dedup import (
    SimilaritySettings,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_matches_sql, get_data_dir, frame, rows


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_near_dedup(texts, shingle_size):
    tokenized = [split_words(text, fold_case=True) for text in texts]
    start_ranges = (range(max(len(words) - shingle_size + 1, 1)) for words in tokenized)
    shingle_sets = [
        {tuple(words[i : i + shingle_size]) for i in starts} - {()}
        for words, starts in zip(tokenized, start_ranges)
    ]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (a, b)
        for (a, set_a), (b, set_b) in pairs
        if set_a and 100 * len(set_a & set_b) >= 80 * len(set_a | set_b)
    ]
    component_ids = find_connected_components(range(len(shingle_sets)), edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), root_id, doc_id == root_id)
        for doc_id, root_id in component_ids.items()
    ]


def make_edited_text(words, num_edits, seed):
    rng, words = random.Random(seed), list(words)
    for word in generate_words(num_edits, -seed):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 2)] = rng.choice([[word], ["the"], []])
    return " ".join(words)


def make_text_variants(words, num_edits, seeds):
    """Return one text per seed, with `num_edits` words replaced by words generated from that seed."""
    texts = []
    for seed in seeds:
        replacements = dict(
            zip(
                random.Random(seed).sample(range(len(words)), num_edits),
                generate_words(num_edits, seed),
            )
        )
        texts.append(
            " ".join(replacements.get(i, word) for i, word in enumerate(words))
        )
    return texts


def make_shingles_df(spark, texts):
    shingles, offsets = SimilaritySettings().shingle_sets(pa.array(texts))
    shingle_lists = (shingles[start:end].tolist() for start, end in pairwise(offsets))
    return frame(spark, "doc_id long, shingles array<long>", enumerate(shingle_lists))


def make_edge_case_corpus():
    """Build a corpus with a large cluster spanning the similarity threshold, a shared passage, a chain and borderline pairs."""
    base = generate_words(150, 1)
    passage = generate_words(80, 2)
    chain_words = generate_words(400, 3)
    texts = [make_edited_text(base, 2 + seed % 8, seed) for seed in range(10, 260)]
    texts += [
        " ".join(passage + generate_words(6 + seed % 25, seed))
        for seed in range(300, 450)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    for seed in range(500, 530):
        words = generate_words(54, seed)
        texts += [" ".join(words[:43]), " ".join(words[: 53 + seed % 2])]
    texts += [
        "one two",
        "ONE\ttwo ",
        "two one",
        "one two three",
        "É",
        "é",
        *EDGE_CASE_TEXTS * 2,
    ]
    random.Random(5).shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "forest",
    [ForestSettings(), ForestSettings(leaf_size=2, max_depth=5, entries_per_block=1)],
    ids=["default", "all crowded"],
)
def test_groups_match_brute_force(spark, forest):
    texts = make_edge_case_corpus()
    docs = with_conflicting_columns(
        documents(spark, texts), "component_id", "kept", "signature"
    )
    assert rows(
        near_duplicate_groups(docs, SimilaritySettings(4), forest)
    ) == brute_force_near_dedup(texts, 4)


def test_exact_search_recovers_pairs_missed_in_oversized_leaves(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(
        near_dedup,
        "_candidates",
        lambda df: df.filter("crowd IS NULL").drop("depth", "crowd"),
    )
    texts = make_edge_case_corpus()
    assert rows(
        near_duplicate_groups(documents(spark, texts), SimilaritySettings(5))
    ) == brute_force_near_dedup(texts, 5)


def test_deviation_postings_cover_all_similar_pairs_without_anchors(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "_MAX_ANCHORS", 0)
    base = generate_words(150, 7)
    texts = [
        *make_edge_case_corpus(),
        *make_text_variants(base, 1, range(600, 620)),
        *make_text_variants(base[:80], 2, range(620, 680)),
    ]
    shingles_df = make_shingles_df(spark, texts).filter("size(shingles) > 0")
    pairs = combinations(
        [(doc_id, set(shingles)) for doc_id, shingles in rows(shingles_df)], 2
    )
    edges = {
        (a, b)
        for (a, set_a), (b, set_b) in pairs
        if 100 * len(set_a & set_b) >= 80 * len(set_a | set_b)
    }

    postings = near_dedup._build_postings(
        shingles_df,
        frame(spark, "doc_id long, component_id long", []),
        SimilaritySettings(),
    )
    candidates_df = (
        postings.alias("a")
        .join(postings.alias("b"), "shingle")
        .filter("a.size <= b.reach AND b.size <= a.reach")
    )
    assert len(edges) > 200 and edges <= set(
        rows(candidates_df.select("a.doc_id", "b.doc_id").distinct())
    )


def test_deviation_postings_prune_candidates_just_below_threshold(spark):
    texts = make_text_variants(generate_words(150, 1), 3, range(10, 610))
    components = frame(
        spark,
        "doc_id long, component_id long",
        [row[::2] for row in brute_force_near_dedup(texts, 5)],
    )
    shingles_df = make_shingles_df(spark, texts)
    prefix_postings = with_component(
        near_dedup._prefix_postings(shingles_df, SimilaritySettings()), components
    )
    deviation_postings = near_dedup._build_postings(
        shingles_df, components, SimilaritySettings()
    )
    prefix_pair_count, deviation_pair_count = (
        near_dedup._find_candidate_component_pairs(postings).count()
        for postings in (prefix_postings, deviation_postings)
    )
    assert 10 * deviation_pair_count < prefix_pair_count


def test_oversized_leaf_yields_one_candidate_per_entry_without_partition_skew(
    spark, as_if_large
):
    forest = ForestSettings(trees=4)
    base = generate_words(300, 1)
    shingles, offsets = SimilaritySettings().shingle_sets(
        pa.array([make_edited_text(base, 1, seed) for seed in range(10, 2010)])
    )
    signatures = forest.signatures(shingles, offsets).to_pylist()
    signatures_df = frame(
        spark, "doc_id long, signature binary", enumerate(signatures)
    ).withColumn("size", lit(296))
    partition_counts_df = (
        forest.neighbours(signatures_df, 80)
        .filter("crowd IS NOT NULL")
        .groupBy(spark_partition_id())
        .count()
    )
    counts = [count for _, count in rows(partition_counts_df)]
    assert 7000 < sum(counts) <= 8000 and max(counts) < 1500


def test_keeps_one_unmodified_row_per_group(spark):
    text_a, text_b = (" ".join(generate_words(50, seed)) for seed in (1, 2))
    records = [
        (3, text_a),
        (3, text_a),
        (4, text_a + " more"),
        (4, text_b),
        (5, text_b),
        (None, text_a),
        (6, None),
        (7, ""),
    ]
    docs = with_conflicting_columns(
        frame(spark, "doc_id long, text string", records), "kept", "rank_no", "bits"
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert rows(deduped_df, "doc_id", "text") == [
        (None, text_a),
        (3, text_a),
        (6, None),
        (7, ""),
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_finds_connected_components_across_shards(spark):
    ids = random.Random(2).sample(range(-500, 500), 300)
    edges = [
        *zip(ids[:40], ids[1:41]),
        *((ids[50], dst) for dst in ids[51:200]),
        *zip(ids[200:250], ids[250:]),
    ]
    components = connected_components(
        frame(spark, "a long, b long", [*edges, (999, 999)]).repartition(7), 100
    )
    assert rows(components) == sorted(
        item
        for item in find_connected_components(ids, edges).items()
        if item[0] != item[1]
    )


def test_near_duplicate_groups_query_matches_sql(spark):
    data_dir = get_data_dir("sf0.01")
    assert_matches_sql(
        queries.near_duplicate_groups(spark, data_dir),
        queries_sql.NEAR_DUPLICATE_GROUPS,
        data_dir,
    )
