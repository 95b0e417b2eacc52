"""Registry of named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ordertrail.plans import (
    analytics,
    extraction,
    incremental,
    marts,
    models,
    predictions,
    quality,
    raw_tables,
    reports,
    streams,
)

_MODULES = (
    models,
    marts,
    reports,
    quality,
    extraction,
    raw_tables,
    incremental,
    streams,
    analytics,
    predictions,
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and inspect.getmodule(function) is module
        and not name.startswith("_")
    }
