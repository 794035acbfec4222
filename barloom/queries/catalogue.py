"""Look up the predefined queries by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from barloom.queries import evaluation, features, labels, loading, models, streams

_QUERY_SIGNATURE = {"spark": "SparkSession", "data_dir": "str", "return": "DataFrame"}


def get_query_catalogue() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public ``(spark, data_dir) -> DataFrame`` function in the query modules, keyed by name."""
    return {
        name: query
        for module in (loading, features, labels, models, evaluation, streams)
        for name, query in vars(module).items()
        if not name.startswith("_")
        and getattr(query, "__annotations__", None) == _QUERY_SIGNATURE
    }
