"""Tests for reply trees against a pure-Python traversal, and for chat template round trips. All turns are synthetic."""

import random

import pytest

from tallyhouse.llm import chat, queries
from tests.llm.support import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import NAN, frame, rows

MESSAGE_SCHEMA = "tree_id long, message_id long, parent_id long, role string, text string, score double"
TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def collect_conversation_paths(conversations):
    parsed_rows = rows(
        chat.parse_conversations(conversations), "tree_id", "branch", "turns"
    )
    return [
        (tree_id, branch, [turn.text for turn in turns])
        for tree_id, branch, turns in parsed_rows
    ]


@pytest.mark.parametrize("per_tree", [2, 100])
def test_top_paths_match_reference_traversal(spark, per_tree):
    rng, messages, expected = random.Random(6), [], []
    for tree_id, size in enumerate([1, 2, 8, 30, 60]):
        ids, paths = rng.sample(range(1000), size), {}
        for i, message_id in enumerate(ids):
            parent_id, score = rng.choice(ids[max(i - 4, 0) : i] or [None]), float(
                rng.randint(0, 2)
            )
            paths[message_id] = [*paths.get(parent_id, []), (message_id, score)]
            messages.append(
                (tree_id, message_id, parent_id, "user", str(message_id), score)
            )
        leaf_paths = [
            paths[leaf]
            for leaf in set(ids) - {message[2] for message in messages[-size:]}
        ]
        leaf_paths.sort(
            key=lambda path: (
                -sum(score for _, score in path) / len(path),
                -len(path),
                path[-1][0],
            )
        )
        expected += [
            (tree_id, rank, [str(node) for node, _ in path])
            for rank, path in enumerate(leaf_paths[:per_tree], 1)
        ]

    trees = with_conflicting_columns(
        frame(spark, MESSAGE_SCHEMA, messages),
        "branch",
        "length",
        "position",
        "rank_no",
    )
    assert (
        collect_conversation_paths(chat.format_reply_trees(trees, per_tree)) == expected
    )


def test_finds_best_path_with_skewed_parent_id(spark, as_if_large):
    id_exprs = ["0 AS tree_id", "id AS message_id", "least(id - 1, 1) AS parent_id"]
    skewed_df = spark.range(5000).selectExpr(
        *id_exprs, "'user' AS role", "string(id) AS text", "id % 4000 AS score"
    )
    assert collect_conversation_paths(chat.format_reply_trees(skewed_df)) == [
        (0, 1, ["0", "1", "3999"])
    ]


def test_handles_orphans_cycles_and_duplicate_messages(spark):
    edges = [(1, 99), (2, 1), (2, 1), (3, 4), (4, 5), (5, 3), (6, 5), (7, 7), (None, 2)]
    messages = [
        (0, message_id, parent_id, None, str(message_id), NAN)
        for message_id, parent_id in edges
    ]
    trees = frame(
        spark, MESSAGE_SCHEMA, [*messages, (None, 1, None, "user", "lost", None)]
    )
    assert collect_conversation_paths(chat.format_reply_trees(trees, 100)) == [
        (0, 1, ["1", "2"])
    ]
    assert chat.format_reply_trees(trees.limit(0)).count() == 0


def test_embedded_markup_round_trips_and_loss_mask_covers_only_assistant_text(spark):
    rng = random.Random(2)
    fragments = [
        chat.TURN,
        chat.TEXT,
        chat.END,
        "<",
        "\\",
        "|end|>",
        "<\\|turn|>",
        "<|",
        "$1",
        "😀",
        "\n",
        "a",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randint(0, 8))) for _ in range(200)),
    ]
    roles = ["user", "assistant", f"assistant{chat.TEXT}"]
    input_rows = [(i % 9, i, rng.choice(roles), text) for i, text in enumerate(texts)]
    conversations = chat.parse_conversations(
        chat.format_reply_trees(
            chat.to_reply_chains(frame(spark, TURN_SCHEMA, input_rows))
        )
    ).collect()
    assert len(conversations) == 9
    for row in conversations:
        turns = [
            (role, text or "")
            for conv_id, _, role, text in input_rows
            if conv_id == row.tree_id
        ]
        assert list(map(tuple, row.turns)) == turns
        assert row.loss_text == "".join(
            text for role, text in turns if role == "assistant"
        )
        assert [
            row.formatted.count(marker) for marker in (chat.TURN, chat.TEXT, chat.END)
        ] == [len(turns)] * 3


def test_turn_order_is_deterministic_with_ties_and_nulls(spark):
    input_rows = [
        (1, None, "user", "last"),
        *[(1, 5, "user", "b")] * 2,
        (1, 5, None, "a"),
        (1, -1, "assistant", None),
    ]
    turns = frame(spark, TURN_SCHEMA, input_rows)
    conversations = chat.format_reply_trees(chat.to_reply_chains(turns))
    assert collect_conversation_paths(conversations) == [
        (1, 1, ["", "a", "b", "b", "last"])
    ]
    assert rows(
        queries.summarize_chat_round_trip(turns), "conv_id", "n_turns", "loss_chars"
    ) == [(1, 5, 0)]
