"""Look up built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from weekledger.queries import (
    analysis,
    changes,
    ingest,
    operations,
    pending,
    reads,
    streams,
    upkeep,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            ingest,
            changes,
            pending,
            reads,
            upkeep,
            streams,
            operations,
            analysis,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
