"""Shared streaming utilities: a file source, a checkpointed sink, idempotent appends and deduplication."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.dedupe import first_per_key
from tallyhouse.session import temporary_settings
from tallyhouse.sources import files, schemas
from tallyhouse.sources.releases import ReleaseStore
from tallyhouse.sources.warehouse import Warehouse

MicroBatchHandler = Callable[[DataFrame, int], None]

# Some streams track every id, so keep state on disk instead of on the heap unless the session overrides this.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession, input_dir: str, columns: schemas.Columns
) -> DataFrame:
    """Stream Parquet files from a directory and its subdirectories.

    Stage each input batch elsewhere and move its directory in, so that all its files land in one micro-batch.
    """
    return (
        spark.readStream.schema(schemas.to_ddl(columns))
        .option("recursiveFileLookup", "true")
        .parquet(input_dir)
    )


@dataclass(frozen=True)
class StreamStorage:
    """Manages the warehouse directory that holds one stream's checkpoint and outputs.

    A running stream retains its last `keep_releases` published snapshots, or all of them if that is None.
    """

    warehouse: Warehouse
    name: str
    keep_releases: int | None = None

    def start(
        self,
        stream: DataFrame,
        handler: MicroBatchHandler,
        drain: bool,
        mode: str = "append",
    ) -> StreamingQuery:
        """Call `handler` with each micro-batch and its id. With `drain`, stop after processing the available data.

        After a crash, the last micro-batch is replayed with the same rows and id. For stateful streams, `handler`
        must evaluate the micro-batch exactly once, because evaluating it updates the state.
        """
        writer = stream.writeStream.outputMode(mode).option(
            "checkpointLocation", self._path("checkpoint")
        )
        spark = stream.sparkSession
        with temporary_settings(
            spark,
            {
                name: spark.conf.get(name, value)
                for name, value in _STATE_STORE_SETTINGS.items()
            },
        ):
            return (
                (writer.trigger(availableNow=True) if drain else writer)
                .foreachBatch(handler)
                .start()
            )

    def start_once_per_key(
        self,
        stream: DataFrame,
        key: str,
        handler: MicroBatchHandler,
        drain: bool,
        order_by: Sequence[str] = (),
    ) -> StreamingQuery:
        """Like `start`, but deduplicate: emit each non-null key once, in the micro-batch where it first arrives.

        Within that micro-batch, keep the first row ordered by `order_by` and then by the other columns. The state is a
        count per key with no watermark, so arbitrarily late duplicates are detected without rescanning history. A
        key is new if and only if its running count equals its count in the micro-batch. Unlike `dropDuplicates`,
        counting pre-aggregates hot keys before the shuffle and lets us choose which row to keep.
        """
        keyed_df = stream.filter(isnotnull(key))
        counts = keyed_df.groupBy(key).agg(count("*").alias("_so_far"))
        rows_and_counts = keyed_df.unionByName(counts, allowMissingColumns=True)

        def process_new_keys(batch_df: DataFrame, batch_id: int) -> None:
            is_new = F.max("_so_far") == count_if(~col("_is_count"))
            flagged_df = batch_df.withColumn("_is_count", isnotnull("_so_far"))
            deduplicated_df = first_per_key(
                flagged_df, key, ["_is_count", *order_by], is_new=is_new
            )
            handler(deduplicated_df.filter("is_new").select(*stream.columns), batch_id)

        return self.start(rows_and_counts, process_new_keys, drain, mode="update")

    def append(self, table: str, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch to a table idempotently. Each batch has its own partition, which a replay overwrites."""
        df.write.mode("overwrite").parquet(f"{self._path(table)}/increment={batch_id}")

    def appended(self, table: str) -> DataFrame:
        """Read all rows appended to a table."""
        files.require_path_exists(
            self.warehouse.spark, self._path(table), "Stream output"
        )
        return self.warehouse.spark.read.parquet(self._path(table)).drop("increment")

    @cached_property
    def releases(self) -> ReleaseStore:
        """The release store for table snapshots that the stream republishes after every micro-batch."""
        return ReleaseStore(
            self.warehouse.spark, self._path("releases"), self.keep_releases
        )

    def _path(self, subdir: str) -> str:
        return self.warehouse.path(f"streams.{self.name}.{subdir}")
