"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the data directory. All stages except the last return
documents, recomputing `n_chars` if they modify the text. The first stage drops null and empty texts; see each
operator's docstring for how later stages handle edge cases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct

from tallyhouse.llm import line_dedup, near_dedup, packing, pii, quality, queries
from tallyhouse.session import make_scratch_path


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality.drop_low_quality(docs)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines that appear in three or more documents, keeping each in only one document."""
    cleaned = line_dedup.drop_repeated_lines(
        docs.select("doc_id", "text", struct("*").alias("doc"))
    )
    return _recompute_n_chars(
        cleaned.select(col("doc").withField("text", col("text")).alias("doc")).select(
            "doc.*"
        )
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster, using 80% similarity on five-word shingles."""
    return near_dedup.drop_near_duplicates(
        docs, near_dedup.SimilaritySettings(shingle_words=5, min_percent=80)
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each PII span with a placeholder label."""
    return _recompute_n_chars(pii.mask_personal_data(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into tokenized pieces and assign each piece a position in a 2,048-token sequence."""
    pieces = packing.split_into_pieces(docs, queries.packing_tokenizer(spark))
    checksummed = pieces.withColumn("ids_crc32", crc32("token_ids"))
    return packing.place_pieces(
        checksummed, expected_pieces=packing.estimate_pieces(docs)
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", remove_near_duplicates),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents` and return the packed pieces, ready for `packing.assemble_sequences`.

    Each stage writes a Parquet table named after the stage under `output_dir`, which defaults to a new path in the
    shared scratch directory. If a table already exists, the write fails without overwriting it.
    """
    output_root = output_dir or make_scratch_path(spark, "corpus")
    docs = queries.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_root}/{name}")
        docs = spark.read.parquet(f"{output_root}/{name}")
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long"))
