"""Read and write CSV files with headers. Text round-trips unchanged; only empty strings and NaN become null."""

from __future__ import annotations

import csv
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count_if,
    format_string,
    from_csv,
    inline,
    isnotnull,
    lit,
    nanvl,
    octet_length,
    posexplode,
    raise_error,
    replace,
    trim,
    when,
)

from tallyhouse.errors import CorruptInputError, MissingInputError
from tallyhouse.functions.cleaning import parse_bigint, replace_nan_with_null
from tallyhouse.sources import files, schemas

# Replacement column names for fields that clash with SQL keywords.
RESERVED_COLUMN_RENAMES = {"default": "in_default"}

# Escape embedded quotes by doubling them, and preserve leading and trailing whitespace.
CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Empty marker file in a dataset directory, indicating that quoted fields may contain line breaks.
MULTILINE_MARKER = "_MULTILINE"

# Candidate types for schema inference, narrowest first, and the pattern each one accepts.
_NUMERIC_PATTERNS = {
    "bigint": r"^ *+[+-]?\d++ *+\z",
    "double": r"^ *+(?:[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|NaN) *+\z",
}


def safe_name(field: str) -> str:
    """Normalize a field name so it needs no quoting in SQL, e.g. `emp.var.rate` becomes `emp_var_rate`."""
    name = re.sub(r"\W", "_", field.strip().lower())
    return RESERVED_COLUMN_RENAMES.get(name, name)


def sanitize_columns(df: DataFrame) -> DataFrame:
    """Rename all columns to SQL-safe names."""
    return df.toDF(*map(safe_name, df.columns))


def read_csv(
    spark: SparkSession,
    path: str,
    types: schemas.Columns,
    *,
    sep: str = ",",
    required: Iterable[str] = (),
    multiline: bool = False,
    infer_others: bool = False,
) -> DataFrame:
    """Read a CSV file, or a directory of files with the same header, and sanitize the column names.

    Columns are matched to `types` by name, ignoring order and case. Undeclared columns remain strings unless
    `infer_others` is set, in which case `infer_types` determines their types. Unparseable numbers become null.
    A missing input or `required` column raises immediately. A mismatched header, unclosed quote or wrong field count
    raises when the file is scanned, so records are never silently dropped.

    By default, each line is one record and large files are split across tasks. If fields may contain line breaks,
    set `multiline` or add a `MULTILINE_MARKER` file; each file is then read by a single task.
    """
    files.require_path_exists(spark, path)
    first_line = spark.read.text(path).filter(trim("value") != "").first()
    if first_line is None:
        raise MissingInputError(f"Input holds no header: {path}")
    if multiline or files.exists(spark, f"{path}/{MULTILINE_MARKER}"):
        raw_df = _read_multiline_csv(spark, path, sep)
    else:
        raw_df = _read_single_line_csv(spark, path, sep, first_line.value)
    missing_cols = sorted(set(required) - set(raw_df.columns))
    if missing_cols:
        raise MissingInputError(
            f"Columns {', '.join(missing_cols)} not found in {path}"
        )

    undeclared_cols = [name for name in raw_df.columns if name not in types]
    dtypes = (
        {**types, **infer_types(raw_df, undeclared_cols)}
        if infer_others and undeclared_cols
        else types
    )
    parsers = {
        "bigint": parse_bigint,
        "double": lambda name: nanvl(col(name).try_cast("double"), lit(None)),
    }
    numeric_cols = [name for name in raw_df.columns if dtypes.get(name) in parsers]
    return raw_df.withColumns(
        {name: parsers[dtypes[name]](name) for name in numeric_cols}
    )


def infer_types(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Infer the narrowest type (bigint, double or string) for each string column. All-null columns default to double.

    Surrounding spaces are ignored. All columns are scanned in one pass, with a plan that does not grow per column.
    """
    candidate_types = [*_NUMERIC_PATTERNS, "string"]
    value = col("value")
    type_rank = (
        when(
            value.rlike(_NUMERIC_PATTERNS["bigint"])
            & isnotnull(value.try_cast("bigint")),
            0,
        )
        .when(value.rlike(_NUMERIC_PATTERNS["double"]), 1)
        .otherwise(2)
    )
    unpivoted = df.select(posexplode(array(*columns)).alias("column", "value")).dropna()
    max_ranks = dict(unpivoted.groupBy("column").agg(F.max(type_rank)).collect())
    return {
        name: candidate_types[max_ranks.get(i, 1)] for i, name in enumerate(columns)
    }


def write_csv(df: DataFrame, output_dir: str, dataset: str) -> str:
    """Overwrite `dataset` in `output_dir` with CSV files that include headers, and return its path."""
    path = f"{output_dir}/{dataset}.csv"
    observation = Observation()
    text = concat_ws("", *(df[name] for name, dtype in df.dtypes if dtype == "string"))
    multiline_count = count_if(text.contains("\n") | text.contains("\r")).alias(
        "breaks"
    )
    replace_nan_with_null(df.observe(observation, multiline_count)).write.mode(
        "overwrite"
    ).options(**CSV_OPTIONS, header="true").csv(path)
    if observation.get["breaks"]:
        files.create_file(df.sparkSession, f"{path}/{MULTILINE_MARKER}")
    return path


def _read_single_line_csv(
    spark: SparkSession, path: str, sep: str, header: str
) -> DataFrame:
    """Parse each line into string columns, validating it first because Spark's parser accepts unclosed quotes."""
    names = [
        safe_name(name) or f"_c{i}"
        for i, name in enumerate(next(csv.reader([header], delimiter=sep)))
    ]
    if len(set(names)) < len(names):
        raise CorruptInputError(f"The header of {path} names a column twice")
    # Use a delimiter that cannot occur in a line, so the reader returns whole lines but still validates each header.
    line_options = {
        **CSV_OPTIONS,
        "sep": "\r",
        "quote": "",
        "header": "true",
        "enforceSchema": "false",
    }
    lines = (
        spark.read.options(**line_options)
        .schema(schemas.to_ddl({header: "string"}))
        .csv(path)
    )
    lines = lines.select("*", "_metadata.file_path").toDF("line", "file")

    escaped_sep = re.escape(sep)
    field_pattern = rf"""(?:"(?:[^"]++|"")*+"|(?!")[^{escaped_sep}]*+)"""
    is_valid = col("line").rlike(
        rf"^{field_pattern}(?:{escaped_sep}{field_pattern}){{{len(names) - 1}}}+\z"
    )
    error_message = format_string(
        f"Not a record of {len(names)} complete fields in %s: %.200s", "file", "line"
    )
    record = when(is_valid, col("line")).otherwise(raise_error(error_message))
    parsed = from_csv(
        record,
        schemas.to_ddl(dict.fromkeys(names, "string")),
        {**CSV_OPTIONS, "sep": sep},
    )
    return lines.select(inline(array(parsed)))


def _read_multiline_csv(spark: SparkSession, path: str, sep: str) -> DataFrame:
    """Read multiline records as string columns, rejecting unbalanced quotes that could consume all later lines."""
    quote_count = F.sum(
        octet_length("value") - octet_length(replace("value", lit('"')))
    ).alias("quotes")
    corrupt_file = (
        spark.read.text(path)
        .groupBy("_metadata.file_path")
        .agg(quote_count)
        .filter(col("quotes") % 2 == 1)
        .first()
    )
    if corrupt_file:
        raise CorruptInputError(f"A quote is never closed in {corrupt_file.file_path}")
    strict_options = {
        "mode": "FAILFAST",
        "unescapedQuoteHandling": "RAISE_ERROR",
        "enforceSchema": "false",
    }
    return sanitize_columns(
        spark.read.options(**CSV_OPTIONS, **strict_options).csv(
            path, sep=sep, header=True, multiLine=True
        )
    )
