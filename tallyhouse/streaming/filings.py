"""Upsert new and amended bank filings as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.errors import MissingInputError
from tallyhouse.jobs.filings import FilingHistory
from tallyhouse.operators.upsert import has_merge_key
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.increments import StreamStorage


class FilingUpserter:
    """Merges each micro-batch into the warehouse's `FilingHistory`.

    The table tracks each filing's version, so the stream is stateless: late-arriving older versions and replayed
    micro-batches are no-ops.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self._home = StreamStorage(warehouse, "filing_upserts")
        self._history = FilingHistory(warehouse)

    def start(self, updates: DataFrame, drain: bool = False) -> StreamingQuery:
        if not self._history.exists():
            raise MissingInputError(
                "Store the current filings before streaming updates into them"
            )
        return self._home.start(updates, self._merge, drain)

    def rejects(self) -> DataFrame:
        """Return the updates rejected so far for a missing bank or report date."""
        return self._home.appended("rejects")

    def _merge(self, updates: DataFrame, batch_id: int) -> None:
        self._home.append("rejects", updates.filter(~has_merge_key()), batch_id)
        self._history.merge(updates)
