"""Catalog of built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from martflow.queries import (
    audits,
    ledger,
    loading,
    marts,
    masks,
    models,
    network,
    streams,
    trips,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (marts, loading, masks, ledger, audits, trips, streams, network, models)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
