"""Incremental, resumable loading of transaction deliveries.

Each `batch_no` identifies one delivery and one table partition. A delivery is committed only once it is recorded in the
ledger, which happens after its written row count has been verified. Partial output from an interrupted write is hidden
from readers and is overwritten when that delivery is reloaded.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, isnull, when

from tallyhouse.errors import MissingInputError, RowCountError
from tallyhouse.operators.joins import skew_safe_join
from tallyhouse.session import materialize_with_metrics, report_frame
from tallyhouse.sources import schemas
from tallyhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

DELIVERIES = "raw.transaction_deliveries"
LEDGER = "raw.delivery_ledger"

_LEDGER_SCHEMA = "batch_no bigint, row_count bigint"


def load_deliveries(
    transactions: DataFrame,
    warehouse: Warehouse,
    fresh: bool = False,
    per_write: int = 52,
) -> int:
    """Load uncommitted deliveries in ascending `batch_no` order and return the number loaded.

    A `fresh` load overwrites the table. Each Spark write covers up to `per_write` deliveries, which limits the work
    lost if the load is interrupted.
    """
    if fresh:
        report_frame(warehouse.spark, [], _LEDGER_SCHEMA).write.parquet(
            warehouse.path(LEDGER), "overwrite"
        )
    ledger = read_ledger(warehouse)
    is_full_load = ledger.isEmpty()
    pending, metrics = materialize_with_metrics(
        transactions.groupBy("batch_no").count().join(ledger, "batch_no", "left_anti"),
        deliveries=F.count("*"),
        strays=F.sum(when(isnull("batch_no"), col("count"))),
    )
    if metrics["strays"]:
        raise MissingInputError(
            f"{metrics['strays']:,} rows have no batch_no, and so belong to no delivery"
        )

    remaining = pending
    for offset in range(0, metrics["deliveries"], per_write):
        row_counts = dict(remaining.orderBy("batch_no").take(per_write))
        _write_deliveries(
            transactions,
            row_counts,
            warehouse,
            replace_table=is_full_load and not offset,
        )
        remaining = pending.filter(col("batch_no") > max(row_counts))
    return metrics["deliveries"]


def read_ledger(warehouse: Warehouse) -> DataFrame:
    """Return the `row_count` of each committed delivery."""
    if not warehouse.exists(LEDGER):
        return report_frame(warehouse.spark, [], _LEDGER_SCHEMA)
    return warehouse.spark.read.schema(_LEDGER_SCHEMA).parquet(warehouse.path(LEDGER))


def read_stored_deliveries(warehouse: Warehouse) -> DataFrame:
    """Return the rows of all committed deliveries."""
    ledger = read_ledger(warehouse)
    if ledger.isEmpty():
        return report_frame(
            warehouse.spark, [], schemas.to_ddl(schemas.CARD_TRANSACTIONS)
        )
    stored_df = warehouse.spark.read.parquet(warehouse.path(DELIVERIES))
    typed_df = stored_df.withColumn("batch_no", col("batch_no").cast("bigint"))
    return skew_safe_join(typed_df, ledger, ["batch_no"], "left_semi").select(
        *stored_df.columns
    )


def delivery_summary(transactions: DataFrame) -> DataFrame:
    """Return the row count, distinct ID count, fraud count and time range of each delivery."""
    return transactions.groupBy("batch_no").agg(
        F.count("*").alias("row_count"),
        count_distinct("transactionid").alias("distinct_ids"),
        count_if(col("isfraud") == 1).alias("fraud_count"),
        F.min("transactiondt").alias("min_dt"),
        F.max("transactiondt").alias("max_dt"),
    )


def _write_deliveries(
    transactions: DataFrame,
    expected_counts: dict[int, int],
    warehouse: Warehouse,
    replace_table: bool,
) -> None:
    spark = warehouse.spark
    path = warehouse.path(DELIVERIES)
    batch_filter = col("batch_no").isin(list(expected_counts))
    writer = (
        transactions.filter(batch_filter)
        .write.mode("overwrite")
        .partitionBy("batch_no")
    )
    writer.option(
        "partitionOverwriteMode", "static" if replace_table else "dynamic"
    ).parquet(path)

    actual_counts = dict(
        spark.read.schema(transactions.schema)
        .parquet(path)
        .filter(batch_filter)
        .groupBy("batch_no")
        .count()
        .collect()
    )
    if actual_counts != expected_counts:
        mismatched_batches = [
            batch_no
            for batch_no, count in expected_counts.items()
            if actual_counts.get(batch_no) != count
        ]
        raise RowCountError(
            f"Deliveries {mismatched_batches} were not stored with the rows that they brought"
        )
    report_frame(spark, list(expected_counts.items()), _LEDGER_SCHEMA).coalesce(
        1
    ).write.parquet(warehouse.path(LEDGER), "append")
    log.info(
        "Stored deliveries %d to %d with %d rows",
        min(expected_counts),
        max(expected_counts),
        sum(expected_counts.values()),
    )
