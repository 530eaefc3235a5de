"""Build the staging views, the intermediate views and the marts from the raw tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, zeroifnull

from tallyhouse.operators import campaigns, risk, staging
from tallyhouse.session import run_concurrently
from tallyhouse.sources.warehouse import Warehouse

VIEWS = (
    "stg_transactions",
    "stg_campaigns",
    "customer_risk_profile",
    "campaign_response",
)
MARTS = ("mart_fraud_dashboard", "mart_campaign_performance", "mart_customer_360")

# Columns that hold the staging row count in aggregated models.
_ROW_COUNT_COLUMNS = ("total_transactions", "total_contacts")


def build_models(transactions: DataFrame, calls: DataFrame) -> dict[str, DataFrame]:
    """Build all seven models, keyed by name. The risk profile is computed once and shared by two marts."""
    stg_df = staging.stg_transactions(transactions)
    computed = run_concurrently(
        transactions.sparkSession,
        {
            "customer_risk_profile": partial(risk.customer_risk_profile, stg_df),
            "stg_campaigns": partial(staging.stg_campaigns, calls),
        },
    )
    response_df = campaigns.campaign_response(staging.clean_calls(calls))
    views = {"stg_transactions": stg_df, **computed, "campaign_response": response_df}
    return views | _build_marts(stg_df, computed["customer_risk_profile"], response_df)


def build_marts(transactions: DataFrame, calls: DataFrame) -> dict[str, DataFrame]:
    """Build only the three marts, avoiding the cost of assigning row numbers to the calls."""
    stg_df = staging.stg_transactions(transactions)
    return _build_marts(
        stg_df,
        risk.customer_risk_profile(stg_df),
        campaigns.campaign_response(staging.clean_calls(calls)),
    )


def store_marts(models: Mapping[str, DataFrame], warehouse: Warehouse) -> None:
    """Overwrite the three mart tables."""
    run_concurrently(
        warehouse.spark,
        {
            name: partial(warehouse.replace, f"marts.{name}", models[name])
            for name in MARTS
        },
    )


def publish_marts(
    transactions: DataFrame, calls: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Register the four temp views, overwrite the three mart tables, and return row counts for each model.

    `source_rows` is the number of staging rows a model represents, which must match across the model's lineage.
    """
    spark = warehouse.spark
    models = build_models(transactions, calls)
    for name in VIEWS:
        models[name].createOrReplaceTempView(name)
    store_marts(models, warehouse)

    view_counts = _count_model_rows({name: spark.table(name) for name in VIEWS}, "view")
    return view_counts.unionByName(
        _count_model_rows(
            {name: warehouse.read(f"marts.{name}") for name in MARTS}, "table"
        )
    )


def _build_marts(
    stg_df: DataFrame, risk_profile_df: DataFrame, response_df: DataFrame
) -> dict[str, DataFrame]:
    return {
        "mart_fraud_dashboard": risk.mart_fraud_dashboard(stg_df, risk_profile_df),
        "mart_campaign_performance": campaigns.mart_campaign_performance(response_df),
        "mart_customer_360": risk.mart_customer_360(risk_profile_df),
    }


def _count_model_rows(
    models: Mapping[str, DataFrame], materialization: str
) -> DataFrame:
    def count_rows(name: str, df: DataFrame) -> DataFrame:
        count_col = next(
            (column for column in _ROW_COUNT_COLUMNS if column in df.columns), None
        )
        return df.agg(
            lit(name).alias("model"),
            lit(materialization).alias("materialized"),
            count("*").alias("row_count"),
            (zeroifnull(F.sum(count_col)) if count_col else count("*")).alias(
                "source_rows"
            ),
        )

    return reduce(
        DataFrame.unionByName, (count_rows(name, df) for name, df in models.items())
    )
