"""Synthetic test documents and a pure-Python reference word tokenizer."""

from __future__ import annotations

import os
import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import get_data_dir, frame

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "\n\n",
    "x",
    "É é \xa0   \x1c 😀 \x00 end",
    "a" * 300_000,
    "ab " * 100_000,
]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame with one document per text and ids starting at 0."""
    return frame(spark, "doc_id long, text string", enumerate(texts))


def with_conflicting_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add the named columns, some that may collide with operators' internal columns, and one that needs quoting."""
    extra_columns = [
        *names,
        "doc",
        "count",
        "size",
        "shard",
        "key",
        "word",
        "serial",
        "version",
        "a.b `c`",
    ]
    return docs.select("*", *(lit("extra").alias(name) for name in extra_columns))


def load_texts(dataset: str) -> dict[int, str | None]:
    """Load the texts of a shared dataset, keyed by document id."""
    table = pq.read_table(f"{get_data_dir(dataset)}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def get_tokenizer_path(name: str) -> str:
    """Return the path of a public tokenizer."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def generate_words(count: int, seed: int) -> list[str]:
    """Generate random words, nearly all of them distinct."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(4, 8)))
        for _ in range(count)
    ]


def generate_text(word_count: int, seed: int) -> str:
    """Generate sentences of random words and English articles, up to three sentences per line."""
    words = generate_words(word_count, seed)
    phrase_pairs = (
        (" ".join(words[i : i + 3]), " ".join(words[i + 3 : i + 6]))
        for i in range(0, word_count, 6)
    )
    sentences = [f"The {first} of a {second}." for first, second in phrase_pairs]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def split_words(text: str | None, fold_case: bool = False) -> list[str]:
    """Split text into words on ASCII whitespace."""
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0D]+", text.encode().lower().decode() if fold_case else text
    )
