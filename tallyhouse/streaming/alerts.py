"""Raise an alert as soon as an offer is sent to a suppressed segment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.suppression import control_gap_alerts
from tallyhouse.session import materialize
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.increments import StreamStorage


class ControlGapMonitor:
    """Checks each contact against the given customer mart exactly once, even if it is late or duplicated."""

    def __init__(self, warehouse: Warehouse, customers: DataFrame) -> None:
        self._home = StreamStorage(warehouse, "control_gap_alerts")
        self._customers = customers

    def start(self, contacts: DataFrame, drain: bool = False) -> StreamingQuery:
        def write_alerts(batch_df: DataFrame, batch_id: int) -> None:
            self._home.append(
                "alerts",
                control_gap_alerts(materialize(batch_df), self._customers),
                batch_id,
            )

        return self._home.start_once_per_key(
            contacts, "contact_id", write_alerts, drain
        )

    def alerts(self) -> DataFrame:
        """Return the alerts raised so far."""
        return self._home.appended("alerts")
