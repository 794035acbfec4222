"""Deduplication of rows by key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from barloom.functions.sql import named


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the first row for each key, sorted by ``order_by``. Tied rows must be exact duplicates.

    Uses an aggregation rather than a window, so any number of duplicates is combined before the shuffle.
    """
    sort_key = order_by[0] if len(order_by) == 1 else f"struct({', '.join(order_by)})"
    aggregations = {
        name: f"min_by(`{name}`, {sort_key})" for name in df.columns if name not in keys
    }
    return df.groupBy(*keys).agg(
        *named(aggregations | ({count_as: "count(*)"} if count_as else {}))
    )


def deduplicate_feed(feed: DataFrame) -> DataFrame:
    """Deduplicate an at-least-once feed by symbol and timestamp, keeping the candle with the lowest ``message_id``."""
    valid_df = feed.filter("symbol IS NOT NULL AND timestamp IS NOT NULL").drop(
        "received_at", "copies"
    )
    return first_per_key(
        valid_df, ["symbol", "timestamp"], ["message_id"], count_as="copies"
    )


def merge_batches(
    batches: Mapping[str, DataFrame], order_by: Sequence[str] = ()
) -> DataFrame:
    """Union batches of bars by column name and deduplicate by symbol and timestamp.

    Earlier batches take precedence, and ``order_by`` breaks ties within a batch. ``origin`` records the source batch.
    """
    tagged = [
        batch.withColumns({"origin": lit(origin), "_batch": lit(index)})
        for index, (origin, batch) in enumerate(batches.items())
    ]
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tagged
    )
    return first_per_key(combined, ["symbol", "timestamp"], ["_batch", *order_by]).drop(
        "_batch", *order_by
    )


def filter_new_bars(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the incoming bars whose symbol and timestamp are not already in ``existing``."""
    return incoming.join(existing, ["symbol", "timestamp"], "left_anti")
