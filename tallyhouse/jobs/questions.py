"""Run an analyst's ad hoc SQL query against the marts and save the full result."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import Any

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from tallyhouse.errors import MissingInputError, InvalidQueryError
from tallyhouse.jobs.refresh import published_marts
from tallyhouse.sources import files
from tallyhouse.sources.tables import has_table, read_table_with_inferred_schema
from tallyhouse.sources.warehouse import Warehouse

# Leaf nodes of an analyzed plan that read no stored data, and functions that could invoke arbitrary Java methods.
_SOURCES_WITHOUT_DATA = {
    "CTERelationRef",
    "LocalRelation",
    "OneRowRelation",
    "Range",
    "UnionLoopRef",
}
_JAVA_CALL = re.compile(r"\b(?:java_method|reflect|try_reflect)\(|ScriptTransformation")


def run_mart_query(query: str, result_table: str, warehouse: Warehouse) -> DataFrame:
    """Run a SQL query on the marts, overwrite `result_table` in the answers layer with the full result, and return it.

    Uses the current validated release, falling back to the most recently built marts. Only queries that read nothing
    but those marts are allowed. A failed query leaves the previous result in place.
    """
    spark = warehouse.spark
    marts_dir = published_marts(warehouse).current() or warehouse.path("marts")
    mart_names = [
        name
        for name in files.list_dir(spark, marts_dir)
        if has_table(spark, marts_dir, name)
    ]
    if not mart_names:
        raise MissingInputError(f"No marts have been published in {warehouse.root}")
    for name in mart_names:
        read_table_with_inferred_schema(spark, marts_dir, name).createOrReplaceTempView(
            name
        )

    try:
        # Wrap the SQL in a subquery so it cannot run DDL, DML or other commands.
        result_df = spark.sql(f"SELECT * FROM (\n{query.strip().removesuffix(';')}\n)")
        _require_marts_only(result_df, marts_dir)
        return warehouse.replace_checked(f"answers.{result_table}", result_df)
    except PySparkException as exc:
        raise InvalidQueryError(f"The question cannot be answered: {exc}") from exc


def _require_marts_only(df: DataFrame, marts_dir: str) -> None:
    plan = df._jdf.queryExecution().analyzed()
    if _JAVA_CALL.search(plan.treeString(True, False, 2**31 - 1, False, False)):
        raise InvalidQueryError("A question may not call Java methods or scripts")
    for subplan in plan, *_iter_scala_seq(plan.subqueriesAll()):
        for leaf in _iter_scala_seq(subplan.collectLeaves()):
            if leaf.nodeName() not in _SOURCES_WITHOUT_DATA and not _is_under_folder(
                leaf, marts_dir
            ):
                raise InvalidQueryError(
                    f"A question may read only the marts, not {leaf.simpleString(5)}"
                )


def _is_under_folder(node: Any, folder: str) -> bool:
    if (
        node.nodeName() != "LogicalRelation"
        or node.relation().getClass().getSimpleName() != "HadoopFsRelation"
    ):
        return False
    return all(
        path.toString().startswith(f"{folder}/")
        for path in _iter_scala_seq(node.relation().location().rootPaths())
    )


def _iter_scala_seq(seq: Any) -> Iterator[Any]:
    return (seq.apply(i) for i in range(seq.size()))
