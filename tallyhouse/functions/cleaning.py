"""Clean and parse numeric and string columns. Invalid values become null instead of failing the job."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    format_string,
    lit,
    lower,
    nanvl,
    regexp_replace,
    substring,
    when,
)

# Sentinel values for missing numbers and strings where nulls are not allowed.
MISSING_NUMBER = -999
MISSING_TEXT = "unknown"

_DECIMAL_NUMBER = r"^\s*[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*$"
# Unicode whitespace characters.
_WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    + "".join(map(chr, range(0x2000, 0x200B)))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, passing an existing Column through unchanged."""
    return col(column) if isinstance(column, str) else column


def finite(number: Column | str) -> Column:
    """Replace NaN and infinite values with null. Spark orders NaN above infinity, so one comparison covers both."""
    return when(F.abs(number) < math.inf, as_column(number))


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    return df.replace(
        math.nan,
        None,
        [name for name, dtype in df.dtypes if dtype in ("float", "double")],
    )


def fill_sentinels(df: DataFrame) -> DataFrame:
    """Fill missing numbers with -999 and missing strings with "unknown"."""
    return df.fillna(MISSING_NUMBER).fillna(MISSING_TEXT)


def whole_digits(number: Column | str) -> Column:
    """Format the integer part of a number as a string: "315", not "315.0". Return null for non-finite values."""
    magnitude = F.abs(number)
    return when(magnitude < 1e18, as_column(number).cast("bigint").cast("string")).when(
        magnitude < math.inf, format_string("%.0f", number)
    )


def clean_text(text: Column | str) -> Column:
    """Lowercase text and trim surrounding whitespace, including tabs and non-breaking spaces."""
    text = as_column(text)
    # Nearly all values start and end with a visible ASCII character, and skipping the trim for them halves the cost.
    is_unpadded = text.between("!", "~") & substring(text, -1, 1).between("!", "~")
    return lower(when(is_unpadded, text).otherwise(btrim(text, lit(_WHITE_SPACE))))


def parse_double(text: Column | str) -> Column:
    """Parse a finite decimal number. Other input becomes null, even if a cast accepts it ("NaN", "1d", "0x1p3")."""
    text = as_column(text)
    # Modulo infinity preserves finite values and turns an overflow such as "1e999" into NaN, without parsing twice.
    return when(
        text.rlike(_DECIMAL_NUMBER),
        nanvl(text.try_cast("double") % math.inf, lit(None)),
    )


def parse_bigint(text: Column | str) -> Column:
    """Parse an integer, also accepting forms such as "12.0". Other input becomes null."""
    text = as_column(text)
    return (
        when(text.contains("."), regexp_replace(text, r"\.0*\s*$", ""))
        .otherwise(text)
        .try_cast("bigint")
    )


def parse_integer(text: Column) -> Column:
    """Like `parse_bigint`, but accept exponents, since Spark renders the JSON number 12345678.0 as "1.2345678E7"."""
    number = when(text.rlike(_DECIMAL_NUMBER), text).try_cast("decimal(38, 19)")
    return coalesce(
        parse_bigint(text), when(number % 1 == 0, number).try_cast("bigint")
    )


def parse_as(text: Column, dtype: str) -> Column:
    """Parse a string column as "bigint", "double" or "string". Empty strings become null."""
    if dtype == "bigint":
        return parse_bigint(text)
    if dtype == "double":
        return parse_double(text)
    return when(text != "", text)
