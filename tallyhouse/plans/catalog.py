"""Registry of predefined queries."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans import (
    campaigns,
    dashboard,
    ingest,
    quality,
    regulatory,
    risk,
    scoring,
    training,
    trends,
)


def reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            risk,
            dashboard,
            trends,
            campaigns,
            regulatory,
            quality,
            ingest,
            scoring,
            training,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
