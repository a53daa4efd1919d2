"""Discover the named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from joulebook.plans import (
    cleaning,
    evaluation,
    exploration,
    ingest,
    regression,
    splitting,
    streams,
    trees,
    weather,
)

type Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    ingest,
    cleaning,
    weather,
    exploration,
    splitting,
    regression,
    trees,
    evaluation,
    streams,
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in ``QUERY_MODULES``, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
