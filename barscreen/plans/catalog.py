"""Registry of queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from barscreen.plans import (
    csv_cache,
    indicators,
    learning,
    market,
    quality,
    refresh,
    research,
    signals,
    streams,
    watchlists,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    refresh,
    csv_cache,
    market,
    indicators,
    signals,
    quality,
    watchlists,
    research,
    learning,
    streams,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
