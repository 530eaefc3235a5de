"""Queries that run each operator on a full table in a data directory, using production settings.

They return audit tables of counts, filter decisions and hashes. Call the operators directly for texts, spans and ids.
Tokenizer files are read from `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from tallyhouse.errors import ConfigurationError
from tallyhouse.llm import (
    bpe,
    chat,
    language_model,
    licenses,
    line_dedup,
    near_dedup,
    packing,
    pii,
    quality,
    search,
)
from tallyhouse.sources import files
from tallyhouse.sources.tables import read_table_with_inferred_schema, get_table_path

ENCODING_RANKS = "byte_bpe_multi_50k.tiktoken"
PACKING_TOKENIZER = "byte_bpe_50k.json"

# A Parquet file up to this size is usually one row group, which only one task can read.
_ROW_GROUP_BYTES = 2**27


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table, repartitioning for parallelism if it is a single file too small to split."""
    path = get_table_path(spark, data_dir, "documents")
    docs = spark.read.parquet(path)
    is_single_split = (
        len(docs.inputFiles()) == 1 and files.size(spark, path) <= _ROW_GROUP_BYTES
    )
    return (
        docs.repartition(spark.sparkContext.defaultParallelism)
        if is_single_split
        else docs
    )


def find_nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each embedding whose id is divisible by 100, return the top 10 other vectors by quantized inner product."""
    vectors = search.quantize_embeddings(
        read_table_with_inferred_schema(spark, data_dir, "embeddings"),
        "vec_id",
        "embedding",
    )
    hits = search.top_k(
        vectors.filter(col("id") % 100 == 0), vectors, 10, skip_own_id=True
    )
    return hits.withColumnRenamed("id", "vec_id")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and `kept` flag (4-word shingles, Jaccard similarity >= 80%)."""
    similarity = near_dedup.SimilaritySettings(shingle_words=4, min_percent=80)
    return near_dedup.near_duplicate_groups(read_documents(spark, data_dir), similarity)


def summarize_chat_round_trip(conversations: DataFrame) -> DataFrame:
    """Format and re-parse each conversation, returning the sizes and hashes of its turns and loss text."""
    parsed = chat.parse_conversations(
        chat.format_reply_trees(chat.to_reply_chains(conversations))
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return parsed.select(
        col("tree_id").alias("conv_id"),
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("loss_text").cast("long").alias("loss_chars"),
        sha2("loss_text", 256).alias("loss_sha256"),
        length("formatted").cast("long").alias("formatted_chars"),
    )


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate and return each document's total and dropped line counts and a hash of the cleaned text."""
    cleaned = line_dedup.drop_repeated_lines(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def encoding_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the hashes of its token ids and decoded bytes."""
    vocabulary = bpe.Vocabulary.read(
        spark, _tokenizer_path(tokenizer_dir, ENCODING_RANKS)
    )
    return bpe.round_trip(read_documents(spark, data_dir), vocabulary).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality signals, filter decision and failed rules."""
    signals = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    assessed = quality.assess_quality(read_documents(spark, data_dir))
    failed_rules = array_join("objections", ",").alias("objections")
    return assessed.select(
        "doc_id", *signals, "base_failed", "kept", "quality", failed_rules
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under recurrent and unigram models, with 1/7 held out of training."""
    held_out = crc32(col("doc_id").cast("string")) % 7 == 2
    return language_model.score_documents(read_documents(spark, data_dir), held_out)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as `kind:start:end`, with counts and a hash of those in `pii.CERTAIN_KINDS`."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    docs = read_documents(spark, data_dir)
    return pii.find_spans(docs, pii.fit_span_model(docs)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.CERTAIN_KINDS
        ),
        sha2(format_spans(filter_spans(*pii.CERTAIN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's comma-separated licenses, most restrictive usage terms and matching sentence ids."""
    return licenses.scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        size("licenses").cast("long").alias("n_licenses"),
        array_join("licenses", ",").alias("licenses"),
        "usage",
        array_join("sentence_ids", ",").alias("sentence_ids"),
    )


def packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the 2,048-token training sequences and a checksum of its token ids."""
    chunks = packing.split_into_pieces(
        read_documents(spark, data_dir), packing_tokenizer(spark, tokenizer_dir)
    )
    return packing.place_pieces(
        chunks.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    )


def packing_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> packing.DocumentTokenizer:
    """Load the tokenizer used for sequence packing."""
    return packing.DocumentTokenizer.read(
        spark, _tokenizer_path(tokenizer_dir, PACKING_TOKENIZER)
    )


def _tokenizer_path(tokenizer_dir: str | None, name: str) -> str:
    folder = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ConfigurationError("Set TOKENIZER_DIR to the folder of tokenizer files")
    # A path without a URI scheme is local to the driver, regardless of the cluster's default file system.
    return (
        f"{folder}/{name}"
        if ":" in folder
        else f"file:{os.path.abspath(folder)}/{name}"
    )
