"""Query registry: every public function defined in the query modules, keyed by name."""

import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tierwise.queries import (
    feed_health,
    histories,
    order_streams,
    outlook,
    quality,
    raw_inputs,
    refreshes,
    revenue,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        refreshes,
        histories,
        feed_health,
        quality,
        raw_inputs,
        revenue,
        order_streams,
        outlook,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def get_reference_sql(query_name: str) -> str | None:
    """Return the equivalent DuckDB SQL for a query, or None if it has none."""
    return getattr(
        sys.modules[QUERIES[query_name].__module__], f"{query_name.upper()}_SQL", None
    )
