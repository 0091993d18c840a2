"""Registry of the predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from curbline.plans import audits, insights, learning, stages, streams, tables, text

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return every public function in the query modules with the signature ``(spark, data_dir)``."""
    return {
        name: query
        for module in (text, tables, audits, insights, learning, streams, stages)
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(query).parameters) == ["spark", "data_dir"]
    }
