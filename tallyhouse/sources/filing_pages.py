"""Landed JSON pages of the regulator's service: `{"data": [{"data": {"REPDTE": ..., "CERT": ...}}, ...]}`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode_outer, from_json, isnotnull, isnull, when

from tallyhouse.functions.cleaning import parse_as, parse_integer
from tallyhouse.functions.documents import parse_json_object
from tallyhouse.sources import files, schemas

# Fields extracted from each record. Their names are uppercase in the source JSON.
PAGE_FIELDS: schemas.Columns = {
    **{name: dtype for name, dtype in schemas.BANK_FILINGS.items() if name != "stname"},
    "lnlsnet": "double",
    "nperfv": "double",
}


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read raw pages from a `.parquet` table or one JSON file per page. For JSON files, `page_id` is the file path."""
    files.require_path_exists(spark, path)
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(schemas.to_ddl(schemas.FILING_PAGES)).parquet(path)
    return spark.read.text(path, wholetext=True).selectExpr(
        "_metadata.file_path AS page_id", "value AS body"
    )


def parse_pages(pages: DataFrame, fields: schemas.Columns = PAGE_FIELDS) -> DataFrame:
    """Explode pages into one row per record, with `page_id`, a null `problem` and the typed fields.

    An unparseable page yields a single row with the reason in `problem`. Entries and fields are read as strings
    before casting, so a malformed value does not affect the rest of the page.
    """
    parsed = pages.select(
        "page_id",
        isnull("body").alias("is_blank"),
        parse_json_object("body", "data: array<string>").alias("page"),
    )
    parse_error = (
        when(col("is_blank"), "no body")
        .when(isnull("page"), "not a complete JSON object")
        .when(isnull("page.data"), "no list of records")
    )
    entries = parsed.select(
        "page_id", parse_error.alias("problem"), col("page.data").alias("entries")
    ).select("page_id", "problem", explode_outer("entries").alias("entry"))
    record_schema = ", ".join(f"{name.upper()}: string" for name in fields)
    records = entries.filter(isnotnull("problem") | isnotnull("entry")).withColumn(
        "record", from_json("entry", f"data struct<{record_schema}>")["data"]
    )
    typed_cols = (
        _parse_field(col("record")[name.upper()], dtype).alias(name)
        for name, dtype in fields.items()
    )
    return records.select("page_id", "problem", *typed_cols)


def _parse_field(raw_value: Column, dtype: str) -> Column:
    return parse_integer(raw_value) if dtype == "bigint" else parse_as(raw_value, dtype)
