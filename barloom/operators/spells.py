"""Gaps-and-islands detection of episodes: maximal runs of rows with the same value, such as trades and drawdowns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from barloom.functions.sql import CUMULATIVE_FRAME, derive, double, named, over
from barloom.operators.partitioning import add_time_bucket
from barloom.schema import RUN_KEY

# Absolute tolerance for treating two drawdowns as equal.
DRAWDOWN_TOLERANCE = 1e-10


def extract_trades(
    positions: DataFrame, cost: float, keys: Sequence[str] = RUN_KEY
) -> DataFrame:
    """Return one row per trade, a run of consecutive rows with the same non-zero ``position``.

    ``cost`` is charged on entry and, for closed trades, again on exit.
    """
    df = _add_segment_start(positions, keys, "position")
    segments = _link_segments(df, keys, _gross="sum(position * future_return)")
    grouped_segments = segments.filter("_value <> 0").groupBy(
        *_episode_key(keys), "_value"
    )
    trades = grouped_segments.agg(
        *named(
            entered="min(_first)",
            last_held="max(_last)",
            samples="sum(_rows)",
            gross_return="sum(_gross)",
            still_open="max_by(_next, _first) IS NULL",
        )
    )
    net_return_expr = (
        f"gross_return - {double(cost)} * IF(still_open, 1, 2) AS net_return"
    )
    return trades.selectExpr(
        *keys,
        "entered",
        "last_held",
        "_value AS side",
        "samples",
        "gross_return",
        net_return_expr,
        "still_open",
    )


def find_drawdown_episodes(
    curves: DataFrame, keys: Sequence[str] = RUN_KEY
) -> DataFrame:
    """Return one row per drawdown episode, with its ``depth`` and its start, trough and recovery timestamps."""
    tolerance = double(DRAWDOWN_TOLERANCE)
    df = _add_segment_start(curves, keys, f"(drawdown < -{tolerance}) IS TRUE")
    df = derive(df, _piece_depth=f"min(drawdown) {over([*keys, '_bucket', '_first'])}")
    trough_candidate = f"IF(_value AND drawdown - _piece_depth <= {tolerance}, struct(timestamp, drawdown), NULL)"
    segments = _link_segments(
        df,
        keys,
        _piece_depth="min(drawdown)",
        _bottom=f"collect_list({trough_candidate})",
    )
    drawdown_segments = derive(
        segments.filter("_value"), depth=f"min(_piece_depth) {over(_episode_key(keys))}"
    )
    episodes = drawdown_segments.groupBy(*_episode_key(keys)).agg(
        *named(
            started="min(_first)",
            trough=f"min(array_min(filter(_bottom, row -> row.drawdown - depth <= {tolerance}).timestamp))",
            recovered="max_by(_next, _first)",
            samples="sum(_rows)",
            depth="min(depth)",
        )
    )
    return episodes.select(*keys, "started", "trough", "recovered", "samples", "depth")


def _episode_key(keys: Sequence[str]) -> list[str]:
    return [*keys, "_scope", "_spell"]


def _add_segment_start(
    df: DataFrame, keys: Sequence[str], value_expr: str
) -> DataFrame:
    """Add ``_first``, the start of each row's segment. A segment is the part of an episode within one time bucket."""
    bucket_keys = [*keys, "_bucket"]
    window = over(bucket_keys, "timestamp")
    df = derive(add_time_bucket(df), _value=value_expr)
    df = derive(df, _before=f"lag(_value) {window}", _next=f"lead(timestamp) {window}")
    return derive(
        df,
        _first=f"max(IF(_value <=> _before, NULL, timestamp)) {over(bucket_keys, 'timestamp', CUMULATIVE_FRAME)}",
    )


def _link_segments(
    df: DataFrame, keys: Sequence[str], **aggregations: str
) -> DataFrame:
    """Return one row per segment with its ``aggregations``, episode key and the next row's timestamp (``_next``).

    A segment in the interior of a bucket is a complete episode. Only a bucket's first and last segments can continue
    across buckets, so only they need a window over the whole series. Their count is bounded by the series' time span.
    """
    segments = df.groupBy(*keys, "_bucket", "_first", "_value").agg(
        *named(
            aggregations,
            _last="max(timestamp)",
            _rows="count(*)",
            _next="max_by(_next, timestamp)",
            _opens="bool_or(_before IS NULL)",
        )
    )
    segments = derive(segments, _scope="IF(_opens OR _next IS NULL, NULL, _bucket)")
    window = over([*keys, "_scope"], "_first")
    segments = derive(
        segments,
        _continues=f"_opens AND _value <=> lag(_value) {window}",
        _next=f"coalesce(_next, lead(_first) {window})",
    )
    return derive(
        segments,
        _spell=f"max(IF(_continues, NULL, _first)) {over([*keys, '_scope'], '_first', CUMULATIVE_FRAME)}",
    )
