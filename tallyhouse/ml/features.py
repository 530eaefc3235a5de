"""Prepare the fraud model's eleven features, including ordinal encoding of the three categorical ones."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct

from tallyhouse.functions.bands import map_values
from tallyhouse.functions.cleaning import MISSING_NUMBER, MISSING_TEXT, finite
from tallyhouse.operators.dedupe import DEDUPE_ORDER, dedupe_transactions
from tallyhouse.operators.joins import skew_safe_join
from tallyhouse.operators.ranking import with_row_number
from tallyhouse.session import materialize, report_frame

KEY = "transactionid"
LABEL = "isfraud"

# Model inputs, in feature vector order.
FEATURES = (
    "transactionamt",
    "productcd",
    "card4",
    "card6",
    "c1",
    "c6",
    "c13",
    "d1",
    "d15",
    "v201",
    "v258",
)
CATEGORIES = ("productcd", "card4", "card6")

# Category values supported in scoring requests. Each value's index is its code.
REQUEST_CATEGORIES = {
    "productcd": ("C", "H", "R", "S", "W"),
    "card4": ("amex", "discover", "mastercard", "visa"),
    "card6": ("credit", "debit"),
}

# Maximum number of codes to inline as literals. Larger lookup tables are joined.
_MAX_INLINE_CODES = 100


@dataclass(frozen=True)
class CategoryCodes:
    """Ordinal encoder backed by a lookup table with `feature`, `value` and `code` columns."""

    table: DataFrame

    @classmethod
    def fit(cls, df: DataFrame) -> CategoryCodes:
        """Assign zero-based codes to each categorical feature's sorted distinct values, treating null as "unknown"."""
        pairs = (
            struct(
                lit(name).alias("feature"),
                coalesce(name, lit(MISSING_TEXT)).alias("value"),
            )
            for name in CATEGORIES
        )
        values_df = with_row_number(
            df.select(inline(array(*pairs))).distinct(), ["feature", "value"], "at"
        )
        offsets = dict(values_df.groupBy("feature").agg(F.min("at")).collect())
        code = (col("at") - map_values("feature", offsets, 0)).cast("int")
        return cls(values_df.select("feature", "value", code.alias("code")))

    @classmethod
    def of(
        cls, spark: SparkSession, categories: Mapping[str, Sequence[str]]
    ) -> CategoryCodes:
        """Build a fixed encoding that uses each value's list index as its code."""
        rows = [
            (name, value, code)
            for name, values in categories.items()
            for code, value in enumerate(values)
        ]
        return cls(report_frame(spark, rows, "feature string, value string, code int"))

    def for_requests(self) -> CategoryCodes:
        """Return only the codes needed for scoring requests. These are few enough to inline, avoiding a join."""
        request_values = [
            value for values in REQUEST_CATEGORIES.values() for value in values
        ]
        return CategoryCodes(self.table.filter(col("value").isin(request_values)))

    def encode(self, df: DataFrame) -> DataFrame:
        """Encode the eleven raw feature columns as numbers. Missing numbers and unseen categories become -999."""
        numeric_cols = {
            name: coalesce(finite(name), lit(float(MISSING_NUMBER)))
            for name in FEATURES
            if name not in CATEGORIES
        }
        encoded_df = df.withColumns(numeric_cols).fillna(MISSING_TEXT, list(CATEGORIES))
        if self._inline is not None:
            return encoded_df.withColumns(
                {
                    name: map_values(name, self._inline[name], MISSING_NUMBER)
                    for name in CATEGORIES
                }
            )
        for name in CATEGORIES:
            codes_df = (
                self.table.filter(col("feature") == name)
                .select("value", "code")
                .toDF(name, "_code")
            )
            encoded_df = skew_safe_join(encoded_df, codes_df, [name], "left")
            encoded_df = encoded_df.withColumn(
                name, coalesce("_code", lit(MISSING_NUMBER))
            ).drop("_code")
        return encoded_df.select(*df.columns)

    @cached_property
    def _inline(self) -> dict[str, dict[str, int]] | None:
        rows = self.table.limit(_MAX_INLINE_CODES + 1).collect()
        if len(rows) > _MAX_INLINE_CODES:
            return None
        return {
            name: {row.value: row.code for row in rows if row.feature == name}
            for name in CATEGORIES
        }


def labelled_transactions(raw_df: DataFrame) -> DataFrame:
    """Deduplicate to the earliest row per transaction. Return the ID, raw features and label of rows labelled 0 or 1.

    The result is materialized because training, evaluation and explanation all reuse it.
    """
    return materialize(
        dedupe_transactions(raw_df)
        .filter(col(LABEL).isin(0, 1))
        .select(KEY, *FEATURES, LABEL)
    )


def transaction_labels(raw_df: DataFrame) -> DataFrame:
    """Return the same IDs and labels as `labelled_transactions`, reading only four columns.

    Rows that tie on those columns have the same ID and label, so tie-breaking does not affect the result.
    """
    deduped_df = dedupe_transactions(
        raw_df.select(
            KEY, LABEL, *(name for name in DEDUPE_ORDER if name in raw_df.columns)
        )
    )
    return materialize(deduped_df.filter(col(LABEL).isin(0, 1)).select(KEY, LABEL))


def build_feature_table(labelled_df: DataFrame) -> tuple[DataFrame, CategoryCodes]:
    """Return the training table (ID, non-null numeric features, label) and its fitted category codes."""
    codes = CategoryCodes.fit(labelled_df)
    return codes.encode(labelled_df), codes
