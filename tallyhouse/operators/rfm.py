"""Recency, frequency and monetary (RFM) scores per billing zip, from 1 (bottom quintile) to 5 (top quintile)."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    desc,
    isnotnull,
    lit,
    percentile_approx,
    posexplode,
    struct,
)

from tallyhouse.functions import bands
from tallyhouse.functions.exact import rounded_sum
from tallyhouse.operators.ranking import flag_top, with_row_number
from tallyhouse.operators.risk import with_txn_date
from tallyhouse.session import materialize, materialize_with_metrics

# Reference date for computing recency.
AS_OF = date(2019, 12, 1)

_NUM_QUANTILES = 5


def rfm_measures(staged: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Compute days since the last transaction, transaction count and total spend per billing zip."""
    return (
        with_txn_date(staged)
        .filter(isnotnull("billing_zip"))
        .groupBy(col("billing_zip").alias("customer_proxy"))
        .agg(
            datediff(lit(as_of.isoformat()).cast("date"), F.max("txn_date"))
            .cast("bigint")
            .alias("recency_days"),
            count("*").alias("frequency"),
            rounded_sum("transaction_amt").alias("monetary"),
        )
    )


def rfm_segments(staged: DataFrame, as_of: date = AS_OF, top_k: int = 200) -> DataFrame:
    """Score zips by exact quintile, matching SQL's NTILE with ties broken by zip, and flag the `top_k` best zips.

    One distributed sort finds the quintile boundaries for all three measures. Every zip is then scored against those
    twelve boundaries, so ranks are never joined back and each task processes only its own range partition.
    """
    measures, metrics = materialize_with_metrics(
        rfm_measures(staged, as_of), count=count("*")
    )
    sort_keys = _score_sort_keys()
    tile_size, remainder = divmod(metrics["count"], _NUM_QUANTILES)
    tile_ends = [
        tile * tile_size + min(tile, remainder) for tile in range(1, _NUM_QUANTILES)
    ]
    boundary_ranks = [
        i * metrics["count"] + end for i in range(len(sort_keys)) for end in tile_ends
    ]

    unpivoted = measures.select(
        posexplode(array(*sort_keys.values())).alias("scale", "value"), "customer_proxy"
    )
    boundaries = (
        with_row_number(unpivoted, unpivoted.columns, "at")
        .filter(col("at").isin(boundary_ranks))
        .collect()
    )

    scores = {
        name: _quantile_score(
            struct(value.alias("value"), "customer_proxy"),
            (
                struct(
                    lit(boundary.value).alias("value"),
                    lit(boundary.customer_proxy).alias("customer_proxy"),
                )
                for boundary in boundaries
                if boundary.scale == i
            ),
        )
        for i, (name, value) in enumerate(sort_keys.items())
    }
    scored = measures.withColumns(scores).select(
        "customer_proxy",
        *scores,
        (col("r_score") + col("f_score") + col("m_score")).alias("rfm_total"),
        bands.rfm_segment("r_score", "f_score").alias("rfm_segment"),
    )
    return flag_top(
        scored,
        [desc("rfm_total"), "customer_proxy"],
        top_k,
        ["customer_proxy"],
        f"in_top_{top_k}",
    )


def rfm_segments_approx(
    staged: DataFrame, as_of: date = AS_OF, accuracy: int = 10_000
) -> DataFrame:
    """Score zips by approximate quintile, using a quantile sketch instead of a sort.

    Equal values get equal scores, and the relative rank error is 1 / `accuracy`.
    """
    measures = materialize(rfm_measures(staged, as_of))
    sort_keys = _score_sort_keys()
    probabilities = [tile / _NUM_QUANTILES for tile in range(1, _NUM_QUANTILES)]
    quantiles = measures.agg(
        *(
            percentile_approx(value, probabilities, accuracy).alias(name)
            for name, value in sort_keys.items()
        )
    )
    boundaries = quantiles.first()
    scored = measures.withColumns(
        {
            name: _quantile_score(value, boundaries[name] or ())
            for name, value in sort_keys.items()
        }
    )
    return scored.withColumn("rfm_segment", bands.rfm_segment("r_score", "f_score"))


def _score_sort_keys() -> dict[str, Column]:
    """Return the ascending sort key for each score. A zip with no dated transactions sorts last on recency."""
    return {
        "r_score": coalesce((-col("recency_days")).cast("double"), lit(math.inf)),
        "f_score": col("frequency").cast("double"),
        "m_score": col("monetary"),
    }


def _quantile_score(value: Column, boundaries: Iterable[Column | float]) -> Column:
    return sum(((value > boundary).cast("int") for boundary in boundaries), lit(1))
