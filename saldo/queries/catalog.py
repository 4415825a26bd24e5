"""Catalog of predefined queries for the command line."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from saldo.queries import (
    analytics,
    learning,
    loading,
    lookups,
    marts,
    quality,
    reports,
    streams,
)

QUERY_MODULES = (
    loading,
    marts,
    reports,
    lookups,
    quality,
    analytics,
    streams,
    learning,
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the query modules' public functions that return a DataFrame, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation is DataFrame
    }
