"""Data quality rules and their evaluation on full tables.

Each rule is an aggregate expression, so all rules for a table are evaluated in one scan. Rules that need value counts
add one narrow scan per column. Value checks ignore nulls, NaN is treated as null, and bounds are
inclusive.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tallyhouse.functions.cleaning import replace_nan_with_null

_VALUE_COUNT_COL = "_copies"


@dataclass(frozen=True)
class Rule:
    """A named data quality check on one column.

    `judge` builds the aggregate expression for the rule's result. If `per_value` is set, it aggregates over the
    column's distinct values and their counts instead of over rows.
    """

    name: str
    column: str
    judge: Callable[[Column], Column]
    per_value: bool = False


def expect_column(column: str) -> Rule:
    """Expect the column to exist."""
    return Rule("exists", column, lambda _: _rule_result(success=lit(True)))


def expect_not_null(column: str) -> Rule:
    """Expect the column to contain no nulls."""
    return Rule(
        "not_null",
        column,
        lambda values: _check_no_unexpected(count_if(values.isNull())),
    )


def expect_unique(column: str) -> Rule:
    """Expect values to be unique. Every row with a duplicated value counts as unexpected."""

    def check(values: Column) -> Column:
        value_count = col(_VALUE_COUNT_COL)
        return _check_no_unexpected(
            zeroifnull(F.sum(when(values.isNotNull() & (value_count > 1), value_count)))
        )

    return Rule("unique", column, check, per_value=True)


def expect_between(column: str, low: float, high: float) -> Rule:
    """Expect every value to be between `low` and `high`."""
    return Rule(
        "between",
        column,
        lambda values: _check_no_unexpected(count_if(~values.between(low, high))),
    )


def expect_in_set(
    column: str, allowed: Sequence[Any], mostly: float = 1.0, name: str = "in_set"
) -> Rule:
    """Expect the fraction of values in `allowed` to be at least `mostly`."""
    tolerance = 1 - Fraction(str(mostly))

    def check(values: Column) -> Column:
        unexpected = count_if(~values.isin(*allowed))
        return _rule_result(
            unexpected * tolerance.denominator <= count(values) * tolerance.numerator,
            unexpected,
        )

    return Rule(name, column, check)


def expect_mean_between(
    column: str, low: float, high: float, weight: str | None = None
) -> Rule:
    """Expect the mean, optionally weighted by another column, to be non-null and between `low` and `high`."""

    def check(values: Column) -> Column:
        weights = when(values.isNotNull(), col(weight) if weight else 1).cast("double")
        return _check_observed_between(
            try_divide(F.sum(values * weights), F.sum(weights)), low, high
        )

    return Rule("mean_between", column, check)


def expect_distinct_ratio_between(column: str, low: float, high: float) -> Rule:
    """Expect the ratio of distinct values to non-null rows to be in range. Fails if there are no non-null values."""

    def check(values: Column) -> Column:
        non_null_count = F.sum(when(values.isNotNull(), col(_VALUE_COUNT_COL)))
        return _check_observed_between(
            try_divide(count(values), non_null_count), low, high
        )

    return Rule("unique_share", column, check, per_value=True)


def evaluate(df: DataFrame, rules: Sequence[Rule], by: Sequence[str] = ()) -> DataFrame:
    """Evaluate every rule against `df`, or against each `by` group, without stopping on failures.

    Each result row has `rule`, `column_name`, `element_count`, `unexpected_count`, `observed_value` and `success`.
    A rule on a missing column fails.
    """
    df = replace_nan_with_null(df)
    row_rules: list[Rule] = []
    value_rules: dict[str, list[Rule]] = {}
    for rule in rules:
        if rule.per_value and rule.column in df.columns:
            value_rules.setdefault(rule.column, []).append(rule)
        else:
            row_rules.append(rule)

    reports = [_build_report(df, row_rules, by, count("*"))] if row_rules else []
    for column, column_rules in value_rules.items():
        value_counts_df = df.groupBy(*dict.fromkeys([*by, column])).agg(
            count("*").alias(_VALUE_COUNT_COL)
        )
        reports.append(
            _build_report(
                value_counts_df, column_rules, by, zeroifnull(F.sum(_VALUE_COUNT_COL))
            )
        )
    return reduce(DataFrame.unionByName, reports)


def _build_report(
    df: DataFrame, rules: Sequence[Rule], by: Sequence[str], row_count: Column
) -> DataFrame:
    entries = (
        struct(
            lit(rule.name).alias("rule"),
            lit(rule.column).alias("column_name"),
            row_count.alias("element_count"),
            (
                rule.judge(df[rule.column])
                if rule.column in df.columns
                else _rule_result(lit(False))
            ).alias("verdict"),
        )
        for rule in rules
    )
    results_df = (
        df.groupBy(*by)
        .agg(array(*entries).alias("entries"))
        .select(*by, inline("entries"))
    )
    return results_df.select(*by, "rule", "column_name", "element_count", "verdict.*")


def _rule_result(
    success: Column, unexpected: Column | int = 0, observed: Column | None = None
) -> Column:
    return struct(
        lit(unexpected).cast("bigint").alias("unexpected_count"),
        lit(observed).cast("double").alias("observed_value"),
        success.alias("success"),
    )


def _check_no_unexpected(unexpected: Column) -> Column:
    return _rule_result(unexpected == 0, unexpected)


def _check_observed_between(observed: Column, low: float, high: float) -> Column:
    return _rule_result(
        coalesce(observed.between(low, high), lit(False)), observed=observed
    )
