"""Parquet warehouse: tables under one root directory, grouped into layers that map to catalog namespaces."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from tallyhouse.errors import MissingInputError, RowCountError
from tallyhouse.session import make_scratch_path
from tallyhouse.sources import files
from tallyhouse.sources.releases import ReleaseStore
from tallyhouse.sources.tables import resolve_published_dir

log = logging.getLogger(__name__)


class Warehouse:
    """Stores table "layer.name" at `root/layer/name` and registers it in the catalog as `prefix_layer.name`.

    Each table version is published as a release under that directory, so replacing a table is atomic.
    Warehouses that share a catalog need different prefixes.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = "bank") -> None:
        self.spark = spark
        # The catalog would resolve a relative path against its own directory.
        self.root = files.qualify_path(spark, root)
        self.prefix = prefix
        self._registered: dict[str, str] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared scratch directory, with a unique namespace prefix."""
        return cls(
            spark,
            make_scratch_path(spark, "warehouse"),
            f"bank_{uuid.uuid4().hex[:12]}",
        )

    def path(self, table: str) -> str:
        """Return the directory of a table or layer."""
        parts = table.split(".")
        if not all(part.isidentifier() for part in parts):
            raise ValueError(f"Not a table name: {table!r}")
        return "/".join([self.root, *parts])

    def sql_name(self, table: str) -> str:
        """Return the table's qualified name in the catalog."""
        return f"{self.prefix}_{table}"

    def exists(self, table: str) -> bool:
        """Return whether the table has been published, by this session or an earlier one."""
        return resolve_published_dir(self.spark, self.path(table)) is not None

    def read(self, table: str) -> DataFrame:
        """Read a table by name, first registering it in the catalog if another session wrote it."""
        published_dir = resolve_published_dir(self.spark, self.path(table))
        if published_dir is None:
            raise MissingInputError(f"Table {table} not found: {self.path(table)}")
        if self._registered.get(table) != published_dir:
            self._register(
                table, published_dir, self.spark.read.parquet(published_dir).schema
            )
        return self.spark.table(self.sql_name(table))

    def replace(self, table: str, rows: DataFrame) -> DataFrame:
        """Atomically overwrite a table, creating it and its namespace if needed, and return the stored table.

        Readers see the previous version until the write completes. A failed write leaves that version in place.
        """
        return self._switch(table, self.write_draft(table, rows), rows.schema)

    def replace_checked(
        self, table: str, rows: DataFrame, expected_rows: int | None = None
    ) -> DataFrame:
        """Like `replace`, but fail unless the written row count equals `expected_rows` (default: the input count)."""
        observation = Observation()
        draft_dir = self.write_draft(
            table, rows.observe(observation, count("*").alias("rows"))
        )
        expected_count = (
            observation.get["rows"] if expected_rows is None else expected_rows
        )
        actual_count = self.spark.read.schema(rows.schema).parquet(draft_dir).count()
        if actual_count != expected_count:
            raise RowCountError(
                f"{actual_count:,} rows were written for {table} instead of {expected_count:,}"
            )
        log.info("Stored %s rows in %s", f"{actual_count:,}", self.sql_name(table))
        return self._switch(table, draft_dir, rows.schema)

    def write_draft(self, table: str, rows: DataFrame) -> str:
        """Write a table's next version to an unpublished directory and return its path."""
        draft_dir = self.releases(table).draft()
        rows.write.parquet(draft_dir)
        return draft_dir

    def releases(self, name: str) -> ReleaseStore:
        """Return the release store used to publish tables or models atomically."""
        return ReleaseStore(self.spark, self.path(name))

    def _switch(self, table: str, draft_dir: str, schema: StructType) -> DataFrame:
        self.releases(table).publish(draft_dir)
        self._register(table, draft_dir, schema.toNullable())
        return self.spark.table(self.sql_name(table))

    def _register(self, table: str, data_dir: str, schema: StructType) -> None:
        """Point the catalog entry at a directory. Tables are external, so dropping one does not delete its files."""
        name = self.sql_name(table)
        layer = table.partition(".")[0]
        table_exists = self.spark.catalog.tableExists(name)
        if table_exists and self.spark.table(name).schema == schema:
            location = data_dir.replace("\\", "\\\\").replace("'", "\\'")
            self.spark.sql(
                f"ALTER TABLE IDENTIFIER(:name) SET LOCATION '{location}'",
                args={"name": name},
            )
        else:
            self.spark.sql(
                "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :location",
                args={"name": self.sql_name(layer), "location": self.path(layer)},
            )
            if table_exists:
                self.spark.sql("DROP TABLE IDENTIFIER(:name)", args={"name": name})
            self.spark.catalog.createTable(
                name, path=data_dir, source="parquet", schema=schema
            )
        self._registered[table] = data_dir
