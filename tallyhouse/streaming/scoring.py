"""Score requests as they arrive, and label the decisions as their outcomes are reported."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, isnotnull, lit, struct
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.ml.model import FraudModel
from tallyhouse.ml.monitoring import latest_labelled_outcome
from tallyhouse.ml.requests import as_transactions, decide, rejected, validate_requests
from tallyhouse.session import materialize
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.increments import StreamStorage


class RequestScorer:
    """Scores or rejects each request exactly once. Invalid requests never fail the stream."""

    def __init__(self, warehouse: Warehouse, model: FraudModel) -> None:
        self._home = StreamStorage(warehouse, "request_scorer")
        self._model = model

    def start(self, requests: DataFrame, drain: bool = False) -> StreamingQuery:
        return self._home.start_once_per_key(
            requests, "request_id", self._answer, drain
        )

    def decisions(self) -> DataFrame:
        """Return the decisions for the valid requests processed so far."""
        return self._home.appended("decisions")

    def rejects(self) -> DataFrame:
        """Return the requests rejected so far, with their bodies and validation errors."""
        return self._home.appended("rejects")

    def answers(self) -> DataFrame:
        """Return the union of decisions and rejections, distinguished by `status`."""
        scored_df = self.decisions().withColumns(
            {"status": lit("scored"), "errors": lit("")}
        )
        responses = scored_df.unionByName(
            self.rejects().withColumn("status", lit("rejected")),
            allowMissingColumns=True,
        )
        return responses.select(
            "request_id",
            "received_at",
            "status",
            "errors",
            "fraud_probability",
            "risk_band",
            "recommendation",
        )

    def _answer(self, requests: DataFrame, batch_id: int) -> None:
        validated_df = materialize(validate_requests(requests))
        decisions = decide(
            as_transactions(validated_df),
            self._model,
            keep=["request_id", "received_at"],
        )
        self._home.append("decisions", decisions, batch_id)
        self._home.append("rejects", rejected(validated_df), batch_id)


class DecisionLabeller:
    """Maintains a log of served decisions, each with its latest labelled fraud outcome.

    The state holds one row per request with no watermark, so an outcome is matched whether it arrives before its
    request or months later, regardless of duplicates or arrival order. Each micro-batch appends only changed rows
    to the log, so its cost does not grow with the history.
    """

    def __init__(self, warehouse: Warehouse, model: FraudModel) -> None:
        self._home = StreamStorage(warehouse, "decision_labeller")
        self._model = replace(model, codes=model.codes.for_requests())

    def start(
        self, requests: DataFrame, outcomes: DataFrame, drain: bool = False
    ) -> StreamingQuery:
        # The inline generator blocks pushdown of the valid-request filter, which would repeat the parsing.
        validated_df = (
            validate_requests(requests).drop("body").select(inline(array(struct("*"))))
        )
        scored_df = decide(
            as_transactions(validated_df),
            self._model,
            keep=["request_id", "received_at"],
        )
        decision = struct("received_at", "fraud_probability", "risk_band").alias(
            "decision"
        )
        decisions = scored_df.select("request_id", decision)
        events = decisions.unionByName(
            outcomes.filter(isnotnull("request_id")), allowMissingColumns=True
        )
        request_states = events.groupBy("request_id").agg(
            F.max("decision").alias("decision"),
            latest_labelled_outcome().alias("report"),
        )

        def write_changes(batch_df: DataFrame, batch_id: int) -> None:
            self._home.append("log", batch_df.filter(isnotnull("decision")), batch_id)

        return self._home.start(request_states, write_changes, drain, mode="update")

    def labelled_decisions(self) -> DataFrame:
        """Return every decision so far with its latest labelled outcome, or nulls if it has none."""
        versions = self._home.appended("log").groupBy("request_id")
        latest_df = versions.agg(
            F.max("decision").alias("decision"), F.max("report").alias("report")
        )
        return latest_df.select(
            "request_id",
            "decision.*",
            "report.outcome_id",
            "report.reported_at",
            "report.isfraud",
        )
