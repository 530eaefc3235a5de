"""Date and time expressions for transactions and filings, all independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    date_add,
    floor,
    lit,
    substring,
    timestamp_add,
    when,
)

from tallyhouse.functions.cleaning import as_column

# Transaction times are offsets in seconds from midnight UTC on this date.
TRANSACTION_EPOCH = date(2017, 11, 30)

_SECONDS_PER_DAY = 86_400
_MIN_OFFSET_SECONDS = (date.min - TRANSACTION_EPOCH).days * _SECONDS_PER_DAY
_MAX_OFFSET_SECONDS = ((date.max - TRANSACTION_EPOCH).days + 1) * _SECONDS_PER_DAY - 1


def transaction_time(offset_seconds: Column | str) -> Column:
    """Return the UTC timestamp of a transaction, or null outside the years 1 to 9999."""
    epoch = lit(TRANSACTION_EPOCH.isoformat()).cast("timestamp_ntz")
    return timestamp_add("SECOND", _null_if_out_of_range(offset_seconds), epoch)


def transaction_date(offset_seconds: Column | str) -> Column:
    """Return the UTC date of a transaction, or null outside the years 1 to 9999."""
    offset_days = floor(_null_if_out_of_range(offset_seconds) / _SECONDS_PER_DAY).cast(
        "int"
    )
    return date_add(lit(TRANSACTION_EPOCH.isoformat()).cast("date"), offset_days)


def month_key(date_col: Column | str) -> Column:
    """Format a date as yyyy-MM."""
    return substring(as_column(date_col).cast("string"), 1, 7)


def filing_date(digits: Column | str) -> Column:
    """Parse a yyyyMMdd integer as a date. Return null unless it has eight digits and is a valid date."""
    digits = as_column(digits)
    return when(
        digits.between(10_000_000, 99_999_999),
        concat_ws(
            "-", floor(digits / 10_000), floor(digits / 100) % 100, digits % 100
        ).try_cast("date"),
    )


def _null_if_out_of_range(offset_seconds: Column | str) -> Column:
    offset_seconds = as_column(offset_seconds)
    return when(
        offset_seconds.between(_MIN_OFFSET_SECONDS, _MAX_OFFSET_SECONDS), offset_seconds
    )
