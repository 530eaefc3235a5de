"""Upsert new and amended bank filings into the existing filings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, isnull, struct

from tallyhouse.operators.joins import skew_safe_join

MERGE_KEY = ("cert", "repdte")
# Columns that determine the latest version of a filing, in order of precedence.
VERSION_COLUMNS = ("received_at", "update_id")


def has_merge_key() -> Column:
    """Return a predicate that is true when both merge key columns are non-null."""
    return isnotnull("cert") & isnotnull("repdte")


def merge_filings(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the latest full record of each updated filing, and all other existing rows unchanged.

    Existing rows retain their version (null for the initial load), which is compared with those of the updates. This
    makes the merge idempotent and independent of batch order. Updates without a merge key are ignored.
    """
    updates = updates.filter(has_merge_key())
    value_columns = [
        name for name in existing.columns if name not in (*MERGE_KEY, *VERSION_COLUMNS)
    ]
    latest_records = (
        existing.filter(isnotnull("update_id"))
        .unionByName(updates)
        .groupBy(*MERGE_KEY)
        .agg(F.max(struct(*VERSION_COLUMNS, *value_columns)).alias("newest"))
        .select(*MERGE_KEY, "newest.*")
    )
    unchanged_records = skew_safe_join(
        existing.filter(isnull("update_id")), updates, MERGE_KEY, "left_anti"
    )
    return unchanged_records.unionByName(latest_records).select(*existing.columns)
