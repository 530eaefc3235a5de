"""Spark session configuration, shared storage, and helpers for checkpointing and concurrent execution."""

from __future__ import annotations

import atexit
import io
import shutil
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.errors import ConfigurationError
from tallyhouse.sources import files

K = TypeVar("K")
T = TypeVar("T")

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"
_LIBRARY_ARCHIVE = "tallyhouse-library.zip"

# These settings only tune performance and resource usage; results never depend on them.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings, applying `settings` as overrides."""
    builder = SparkSession.builder.appName("tallyhouse").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings within a `with` block. Streaming queries started inside it retain the overrides."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a local session may leave the setting out. It then gets a temporary folder that lasts as long as the process.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured_dir or _get_temp_dir(sc.master))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def _get_temp_dir(master: str) -> str:
    if master != "local" and not master.startswith("local["):
        raise ConfigurationError(
            f"Set {SHARED_DIR_CONFIG_KEY} to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="tallyhouse-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def distribute_library(spark: SparkSession) -> None:
    """Ship this package to the executors so Python workers can import it even if it is not installed there."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    # A package imported from an archive was already distributed via `--py-files`.
    if not package_dir.is_dir() or any(
        name.endswith(_LIBRARY_ARCHIVE) for name in sc.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = files.qualify_path(
        spark, f"{make_scratch_path(spark, 'library')}/{_LIBRARY_ARCHIVE}"
    )
    files.create_file(spark, path, buffer.getvalue())
    sc.addPyFile(path)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory so it is computed once and survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `df` and collect the named global aggregates in the same pass."""
    observation = Observation()
    checkpointed_df = materialize(
        df.observe(
            observation, *(column.alias(name) for name, column in aggregates.items())
        )
    )
    return checkpointed_df, observation.get


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan before expensive per-row work if it has at most half as many partitions as cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() * 2 <= parallelism
        else df
    )


def run_concurrently(
    spark: SparkSession, actions: Mapping[K, Callable[[], T]]
) -> dict[K, T]:
    """Run independent Spark actions concurrently, waiting for all to finish before returning or raising."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
    return {name: future.result() for name, future in futures.items()}


def report_frame(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: str
) -> DataFrame:
    """Build a small job summary DataFrame, using Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
