r"""Convert reply trees into training conversations by finding, ranking and formatting their root-to-leaf paths.

A message has `tree_id`, `message_id`, `parent_id` (null at a root), `role`, `text` and `score`. A turn is formatted as

    <|turn|>ROLE<|text|>TEXT<|end|>

followed by a newline. Markers inside a role or text are escaped with a backslash after the `<`. A marker that already
has backslashes there gets one more, so escaping is reversible. All other text is unchanged.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    count,
    desc,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    nanvl,
    nullifzero,
    regexp_replace,
    row_number,
    shiftright,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tallyhouse.llm.columns import text_or_empty
from tallyhouse.llm.texts import with_kernel
from tallyhouse.operators.bloom import KeyBloomFilter
from tallyhouse.operators.joins import skew_safe_join
from tallyhouse.operators.ranking import top_per_group
from tallyhouse.session import materialize, materialize_with_metrics

TURN = "<|turn|>"
TEXT = "<|text|>"
END = "<|end|>\n"

_MARKER_TAIL = r"(\\*+\|(?:turn|text|end)\|>)"
_ESCAPED_MARKER = re.compile(r"<\\" + _MARKER_TAIL)
_FORMATTED_TURN = re.compile(
    f"{re.escape(TURN)}(.*?){re.escape(TEXT)}(.*?){re.escape(END)}", re.DOTALL
)
_MESSAGE = ["tree_id", "message_id"]


def to_reply_chains(conversations: DataFrame) -> DataFrame:
    """Convert rows of `conv_id`, `turn`, `role` and `text` into messages, each replying to the previous turn.

    Null turns sort last, and ties are broken by role and text. Duplicate rows are kept as separate turns.
    """
    turns = conversations.select(
        "conv_id",
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    row_num = row_number().over(
        Window.partitionBy("conv_id").orderBy(asc_nulls_last("turn"), "role", "text")
    )
    return turns.withColumn("message_id", row_num).select(
        col("conv_id").alias("tree_id"),
        "message_id",
        nullifzero(col("message_id") - 1).alias("parent_id"),
        "role",
        "text",
        lit(0.0).alias("score"),
    )


def format_reply_trees(
    messages: DataFrame, top_k: int = 1, loss_role: str = "assistant"
) -> DataFrame:
    """Format each tree's `top_k` highest-scoring root-to-leaf paths as conversations.

    Returns `tree_id`, `branch` (1-based rank), `leaf_id`, `score`, the `formatted` text and `loss_spans`: the `start`
    and `end` code point offsets in it of each `loss_role` text. Paths are ranked by mean message score, with ties going
    to the longer path, then the smaller leaf id. Each conversation is a single row, so each path must fit in memory.

    A null role or text is treated as empty, and a null or NaN score as 0. A message with a missing parent is a root.
    Messages with null ids, and those in or below a cycle, are dropped. Rows are deduplicated by ids, keeping the first
    by parent, role, text and score. Other columns are ignored.
    """
    fields = {
        "parent_id": col("parent_id").cast(messages.schema["message_id"].dataType),
        "role": text_or_empty("role"),
        "text": text_or_empty(),
        "score": zeroifnull(nanvl(col("score").cast("double"), lit(0.0))),
    }
    valid_df = messages.select(
        *_MESSAGE, *(expr.alias(name) for name, expr in fields.items())
    ).dropna(subset=_MESSAGE)
    deduplicated_df = top_per_group(valid_df, _MESSAGE, list(fields), 1)
    nodes, metrics = materialize_with_metrics(
        deduplicated_df, replies=count("parent_id")
    )

    paths, jump_tables = _compute_root_paths(nodes, metrics["replies"])
    parents = (
        nodes.select("tree_id", col("parent_id").alias("message_id"))
        .dropna()
        .distinct()
    )
    leaves = paths.join(parents, _MESSAGE, "left_anti")
    scored_df = leaves.withColumn("score", col("total") / col("length"))
    top_df = top_per_group(
        scored_df,
        ["tree_id"],
        [desc("score"), desc("length"), "message_id"],
        top_k,
        "branch",
    )
    return _render(
        _expand_leaf_paths(top_df, jump_tables).join(
            nodes.select(*_MESSAGE, "role", "text"), _MESSAGE
        ),
        loss_role,
    )


def parse_conversations(conversations: DataFrame) -> DataFrame:
    """Add `turns` (role and text), parsed from `formatted` alone, and `loss_text`, the text covered by `loss_spans`.

    Markers are unescaped in both columns.
    """

    def parse_batch(formatted: pa.Array, loss_spans: pa.Array) -> tuple[list, list]:
        turns, loss_texts = [], []
        for text, spans in zip(formatted.to_pylist(), loss_spans.to_pylist()):
            turns.append(
                [
                    tuple(map(_unescape_markers, parts))
                    for parts in _FORMATTED_TURN.findall(text)
                ]
            )
            loss_texts.append(
                "".join(
                    _unescape_markers(text[span["start"] : span["end"]])
                    for span in spans or ()
                )
            )
        return turns, loss_texts

    schema = "turns array<struct<role: string, text: string>>, loss_text string"
    return with_kernel(
        conversations,
        text_or_empty("formatted"),
        parse_batch,
        schema,
        col("loss_spans"),
    )


def _compute_root_paths(
    nodes: DataFrame, pending_count: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Trace each message to its root by pointer jumping, doubling the distance with each self-join.

    Returns the `length` and `total` score of each message's path, and for each k a jump table of 2^k-th ancestors.
    Each iteration joins only the pending messages against their own trees, so one deep tree does not add work for
    the others. If no message reaches a root in an iteration, only cycles remain.
    """
    path_cols = {
        "ancestor_id": col("parent_id"),
        "length": lit(1).cast("long"),
        "total": col("score"),
    }
    frontier = nodes.withColumns(path_cols).select(*_MESSAGE, *path_cols)
    paths = frontier.filter(isnull("ancestor_id"))
    jump_tables = []
    while pending_count:
        pending_df = frontier.filter(isnotnull("ancestor_id"))
        candidates = (
            KeyBloomFilter.of(pending_df, "tree_id", pending_count)
            .suspects(paths)
            .union(pending_df)
        )
        ancestors = candidates.select(
            "tree_id",
            col("message_id").alias("ancestor_id"),
            struct(*path_cols).alias("onward"),
        )
        sums = (
            (col(name) + zeroifnull(f"onward.{name}")).alias(name)
            for name in ("length", "total")
        )
        joined_df = skew_safe_join(
            pending_df, ancestors, ["tree_id", "ancestor_id"], "left"
        )
        next_frontier = joined_df.select(*_MESSAGE, "onward.ancestor_id", *sums)
        frontier, metrics = materialize_with_metrics(
            next_frontier, unfinished=count("ancestor_id")
        )
        if metrics["unfinished"] == pending_count:
            break
        jump_tables.append(pending_df.select(*_MESSAGE, "ancestor_id"))
        paths = paths.union(frontier.filter(isnull("ancestor_id")))
        pending_count = metrics["unfinished"]
    return paths, jump_tables


def _expand_leaf_paths(leaves: DataFrame, jump_tables: list[DataFrame]) -> DataFrame:
    """Return every message on the path to each leaf, with its `position`.

    Each join doubles the number of resolved messages. A path enters at the largest jump that fits its length.
    """
    path_cols = ["tree_id", "branch", "leaf_id", "score"]
    leaf_nodes = leaves.withColumns(
        {"leaf_id": col("message_id"), "position": col("length") - 1}
    )
    leaf_nodes = materialize(leaf_nodes.select(*path_cols, "message_id", "position"))
    nodes = leaf_nodes.limit(0)
    for level, jump_table in reversed(list(enumerate(jump_tables))):
        resolved_df = nodes.union(leaf_nodes.filter(shiftright("position", level) == 1))
        ancestor = struct(
            col("ancestor_id").alias("message_id"),
            (col("position") - 2**level).alias("position"),
        )
        exploded = inline(array(struct("message_id", "position"), ancestor))
        nodes = (
            resolved_df.join(jump_table, _MESSAGE, "left")
            .select(*path_cols, exploded)
            .filter(col("position") >= 0)
        )
    return nodes.union(leaf_nodes.filter(col("position") == 0))


def _render(turns: DataFrame, loss_role: str) -> DataFrame:
    header = concat(lit(TURN), _escape_markers("role"), lit(TEXT))
    body = _escape_markers("text")
    formatted_df = turns.withColumns(
        {"turn": concat(header, body, lit(END)), "heading_chars": length(header)}
    )
    turn_window = Window.partitionBy("tree_id", "branch").orderBy("position")
    offsets_df = formatted_df.withColumn(
        "turn_end", F.sum(length("turn")).over(turn_window)
    )
    span = struct(
        (col("turn_end") - length("turn") + col("heading_chars")).alias("start"),
        (col("turn_end") - len(END)).alias("end"),
    )
    return offsets_df.groupBy("tree_id", "branch", "leaf_id").agg(
        F.max("score").alias("score"),
        array_join(
            sort_array(collect_list(struct("position", "turn")))["turn"], ""
        ).alias("formatted"),
        sort_array(collect_list(when(col("role") == loss_role, span))).alias(
            "loss_spans"
        ),
    )


def _escape_markers(column: str) -> Column:
    return regexp_replace(column, "<" + _MARKER_TAIL, r"<\\$1")


def _unescape_markers(text: str) -> str:
    return _ESCAPED_MARKER.sub(r"<\1", text)
