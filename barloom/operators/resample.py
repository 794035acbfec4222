"""Resample candles into bars of longer timeframes."""

from __future__ import annotations

from collections.abc import Sequence
from math import lcm

from pyspark.sql import DataFrame

from barloom.functions import clock
from barloom.functions.sql import derive, named
from barloom.schema import PRICES

STANDARD_TIMEFRAMES = ("M1", "M5", "M15", "H1", "H4", "D1")

# OHLCV aggregations, where ``_at`` is each row's original timestamp. The same rules roll bars up into longer ones.
_BAR_AGGREGATIONS = {
    "open": "min_by(open, IF(open IS NULL, NULL, _at))",
    "high": "max(high)",
    "low": "min(low)",
    "close": "max_by(close, IF(close IS NULL, NULL, _at))",
    "volume": "coalesce(sum(volume), 0)",
    "candles": "sum(candles)",
}


def bar_start(timeframe: str) -> str:
    """Return a SQL expression that truncates ``timestamp`` to the start of its bar in the given timeframe."""
    return clock.bar_start(
        "timestamp", f"{clock.timeframe_minutes(timeframe) * clock.MINUTE_US}L"
    )


def resample(candles: DataFrame, timeframe: str) -> DataFrame:
    """Aggregate candles into bars of one timeframe. Candles must be unique by symbol and timestamp.

    Null prices are ignored. Bars that still lack an OHLC price are dropped, and gaps are not filled.
    """
    return _aggregate_bars(
        derive(candles, candles="1"), ["symbol"], bar_start(timeframe)
    ).dropna(subset=list(PRICES))


def resample_many(
    candles: DataFrame, timeframes: Sequence[str] = STANDARD_TIMEFRAMES
) -> DataFrame:
    """Resample candles to several timeframes, using the same rules as ``resample``.

    Candles are pre-aggregated to one-minute bars, then repartitioned by symbol and a period aligned with every
    timeframe. No bar crosses a period boundary, so all timeframes are aggregated without another shuffle.
    """
    durations = {
        timeframe.upper(): clock.timeframe_minutes(timeframe)
        for timeframe in timeframes
    }
    period_minutes = lcm(
        *(max(minutes, clock.UNIT_MINUTES["D"]) for minutes in durations.values())
    )
    steps = ", ".join(
        f"'{timeframe}', {minutes * clock.MINUTE_US}L"
        for timeframe, minutes in durations.items()
    )
    minute_bars = _aggregate_bars(
        derive(candles, candles="1"), ["symbol"], bar_start("M1")
    )
    partitioned_df = derive(
        minute_bars, _period=clock.time_bucket(period_minutes)
    ).repartition("symbol", "_period")
    exploded_df = partitioned_df.selectExpr(
        "*", f"explode(map({steps})) AS (timeframe, _step)"
    )
    bars = _aggregate_bars(
        exploded_df,
        ["symbol", "_period", "timeframe"],
        clock.bar_start("timestamp", "_step"),
    )
    return bars.dropna(subset=list(PRICES)).drop("_period")


def _aggregate_bars(df: DataFrame, keys: Sequence[str], start_expr: str) -> DataFrame:
    return (
        derive(df, _at="timestamp", timestamp=start_expr)
        .groupBy(*keys, "timestamp")
        .agg(*named(_BAR_AGGREGATIONS))
    )
