"""Raw transaction streams: deduplication, data quality checks, daily fraud metrics and the suppression list."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import bool_and, isnull
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators import quality, risk, trends
from tallyhouse.operators.joins import skew_safe_join
from tallyhouse.operators.staging import stg_transactions
from tallyhouse.session import materialize
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.increments import StreamStorage


class TransactionDeduplicator:
    """Deduplicates transactions by id, keeping the earliest row from the first input batch that contains the id."""

    def __init__(self, warehouse: Warehouse) -> None:
        self._home = StreamStorage(warehouse, "duplicate_guard")

    def start(self, transactions: DataFrame, drain: bool = False) -> StreamingQuery:
        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._home.append("transactions", batch_df, batch_id)

        return self._home.start_once_per_key(
            transactions,
            "transactionid",
            write_batch,
            drain,
            ["batch_no", "transactiondt"],
        )

    def transactions(self) -> DataFrame:
        """Return the deduplicated transactions stored so far."""
        return self._home.appended("transactions")


class BatchValidator:
    """Validates each input batch (`batch_no`) against the transaction rules, then accepts or quarantines it in full."""

    def __init__(self, warehouse: Warehouse) -> None:
        self._home = StreamStorage(warehouse, "delivery_gate")

    def start(self, transactions: DataFrame, drain: bool = False) -> StreamingQuery:
        return self._home.start(transactions, self._judge, drain)

    def report(self) -> DataFrame:
        """Return the result of each rule for each input batch so far, and whether the batch was `accepted`."""
        return self._home.appended("report")

    def accepted(self) -> DataFrame:
        """Return the raw transactions from input batches that passed every rule."""
        return self._home.appended("transactions")

    def quarantined(self) -> DataFrame:
        """Return the raw transactions from input batches that failed a rule."""
        return self._home.appended("quarantine")

    def _judge(self, batch_df: DataFrame, batch_id: int) -> None:
        all_passed = bool_and("success").over(Window.partitionBy("batch_no"))
        report = materialize(
            quality.run_transactions_suite(batch_df, by=["batch_no"]).withColumn(
                "accepted", all_passed
            )
        )
        accepted_batches = (
            report.filter("accepted").select("batch_no", "accepted").distinct()
        )
        flagged_df = skew_safe_join(batch_df, accepted_batches, ["batch_no"], "left")
        self._home.append(
            "transactions",
            flagged_df.filter("accepted").select(*batch_df.columns),
            batch_id,
        )
        self._home.append(
            "quarantine",
            flagged_df.filter(isnull("accepted")).select(*batch_df.columns),
            batch_id,
        )
        self._home.append("report", report, batch_id)


class DailyFraudAggregator:
    """Maintains daily fraud metrics per product and card network.

    There is no watermark, so late rows always count towards their event date. The state is one row per day, product and
    network, so it does not grow with the number of transactions.
    """

    def __init__(self, warehouse: Warehouse, keep_releases: int | None = None) -> None:
        self._home = StreamStorage(warehouse, "daily_fraud", keep_releases)

    def start(self, transactions: DataFrame, drain: bool = False) -> StreamingQuery:
        def publish_metrics(metrics: DataFrame, _: int) -> None:
            self._home.releases.publish_table("daily_fraud", metrics)

        metrics = trends.daily_fraud(
            stg_transactions(transactions), "product_code", "card_network"
        )
        return self._home.start(metrics, publish_metrics, drain, mode="complete")

    def figures(self) -> DataFrame:
        """Return the daily fraud metrics as of the last completed micro-batch."""
        return self._home.releases.read("daily_fraud")


class CustomerMartUpdater:
    """Keeps the customer mart and the suppression list derived from it up to date.

    The state holds running totals per segment, so earlier transactions are never rescanned. Every micro-batch changes
    the mean and standard deviation across segments, so all risk bands are recomputed and the full mart is republished.
    """

    def __init__(self, warehouse: Warehouse, keep_releases: int | None = None) -> None:
        self._home = StreamStorage(warehouse, "customer_mart", keep_releases)

    def start(self, transactions: DataFrame, drain: bool = False) -> StreamingQuery:
        def publish_mart(totals: DataFrame, _: int) -> None:
            self._home.releases.publish_table(
                "mart_customer_360",
                risk.mart_customer_360(risk.assign_risk_bands(totals)),
            )

        return self._home.start(
            risk.segment_totals(stg_transactions(transactions)),
            publish_mart,
            drain,
            mode="complete",
        )

    def mart(self) -> DataFrame:
        """Return the customer mart as of the last completed micro-batch."""
        return self._home.releases.read("mart_customer_360")
