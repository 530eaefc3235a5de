"""Utilities for processing text in blocks on Python workers: NumPy/Arrow kernels and tokenization."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm import arrays
from tallyhouse.llm.columns import with_fields
from tallyhouse.session import distribute_library

# Approximate input size per kernel call, which bounds its memory use. A single larger value is passed whole.
BLOCK_BYTES = 2**20

# Approximate size of each Arrow batch that an executor sends to its Python worker.
BATCH_BYTES = 2**22
_BATCH_SIZE_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Kernel = Callable[..., Sequence[Any]]


def prepare_workers(spark: SparkSession) -> None:
    """Distribute the library to workers and cap Arrow batches at `BATCH_BYTES`, unless a limit is already configured.

    Spark's default of 10,000 rows is tens of megabytes of text, held in memory by both the executor and its worker.
    """
    distribute_library(spark)
    if spark.conf.get(_BATCH_SIZE_SETTING, None) is None:
        spark.conf.set(_BATCH_SIZE_SETTING, BATCH_BYTES)


def with_kernel(
    df: DataFrame,
    column: Column,
    kernel: Kernel,
    schema: str,
    *extra_cols: Column,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply `kernel` to blocks of a text or binary column and append the output columns defined by `schema`.

    The kernel must return one row per input row. Matching slices of `extra_cols` are passed as additional arguments.
    Results are yielded block by block, without buffering.
    """
    prepare_workers(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    pa_schema = arrow_schema(schema)
    is_single_column = not extra_cols

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        _collect_garbage()
        for batch in batches:
            inputs = (batch,) if is_single_column else batch
            for start, end in _block_bounds(inputs[0], block_bytes):
                yield record_batch(
                    kernel(*(values[start:end] for values in inputs)), pa_schema
                ).to_struct_array()

    return with_fields(
        df,
        arrow_udf(process_batches, spark_schema)(column, *extra_cols),
        spark_schema.names,
    )


def flat_map_blocks(df: DataFrame, kernel: Kernel, schema: str) -> DataFrame:
    """Apply `kernel` to record batches with a `text` column. It may return any number of rows matching `schema`."""
    prepare_workers(df.sparkSession)
    pa_schema = arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _collect_garbage()
        for batch in batches:
            for start, end in _block_bounds(batch["text"], BLOCK_BYTES):
                yield record_batch(kernel(batch[start:end]), pa_schema)

    return df.mapInArrow(process_batches, schema)


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def record_batch(columns: Sequence[Any], pa_schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from Arrow arrays, NumPy arrays or lists."""
    typed_arrays = [
        pa.array(column, field.type)
        for column, field in zip(columns, pa_schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(typed_arrays, schema=pa_schema)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a block of texts. Text `i` contains `distinct[codes[offsets[i]:offsets[i + 1]]]`."""

    codes: np.ndarray
    offsets: np.ndarray
    distinct: pa.Array

    @classmethod
    def of(cls, texts: pa.Array, *, fold_case: bool) -> Words:
        """Tokenize on ASCII whitespace. Case folding only affects A-Z."""
        tokens = pc.ascii_split_whitespace(
            pc.ascii_lower(texts) if fold_case else texts
        )
        encoded = pc.dictionary_encode(tokens.flatten())
        codes = encoded.indices.to_numpy()
        offsets = tokens.offsets.to_numpy().astype(np.int64)
        # Drop the empty tokens produced by empty texts and by leading or trailing whitespace.
        empty_indices = np.flatnonzero(
            codes == pc.index(encoded.dictionary, "").as_py()
        )
        return cls(
            np.delete(codes, empty_indices),
            offsets - np.searchsorted(empty_indices, offsets),
            encoded.dictionary,
        )

    def distinct_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word, stable across blocks."""
        return arrays.hash_bytes(
            self.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        )

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.offsets[1:], np.diff(self.offsets)) - np.arange(
            len(self.codes)
        )

    def total(self, values_by_code: np.ndarray) -> np.ndarray:
        """Sum values over the words of each text, given one number or flag per distinct word."""
        return arrays.segment_sums(values_by_code.take(self.codes), self.offsets)


def _collect_garbage() -> None:
    """Free memory left by earlier tasks on a reused worker. Kernels allocate too few objects to trigger GC."""
    gc.collect()
    pa.default_memory_pool().release_unused()


def _block_bounds(values: pa.Array, block_bytes: int) -> Iterable[tuple[int, int]]:
    offsets = arrays.lengths_to_offsets(pc.binary_length(values).to_numpy())
    boundaries = np.flatnonzero(np.diff(offsets[:-1] // block_bytes)) + 1
    return pairwise([0, *boundaries.tolist(), len(values)])
