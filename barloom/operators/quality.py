"""Data quality checks and timestamp parsing for incoming data."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from barloom.functions import clock
from barloom.functions.sql import derive, derive_once, named
from barloom.operators.dedup import first_per_key
from barloom.operators.partitioning import join_per_series
from barloom.schema import BAR_COLUMNS, BAR_KEY, OHLCV
from barloom.settings import FILL_METHODS, SOURCES

_MAX_ERROR_EXAMPLES = 5

# SQL predicates that each instrument's load settings must satisfy.
_INSTRUMENT_RULES = {
    "source": f"source IN {SOURCES}",
    "timeframe": rf"timeframe RLIKE r'^{clock.TIMEFRAME_PATTERN}\z'",
    "fill_method": f"fill_method IN {FILL_METHODS}",
    "price_scale": "price_scale > 0",
    "end_year": "coalesce(end_year, start_year) >= start_year",
}


def require_columns(df: DataFrame, required: Iterable[str] = BAR_COLUMNS) -> DataFrame:
    """Return ``df``, or raise ``ValueError`` listing the missing required columns."""
    present = set(df.columns)
    if missing := [name for name in required if name not in present]:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
    return df


def require_valid_instruments(instruments: DataFrame) -> DataFrame:
    """Return ``instruments``, or raise ``ValueError`` with examples of invalid load settings."""
    cases = " ".join(
        f"WHEN ({rule}) IS NOT TRUE THEN concat_ws(' ', symbol, 'has {name}', CAST({name} AS STRING))"
        for name, rule in _INSTRUMENT_RULES.items()
    )
    if (
        errors := instruments.selectExpr(f"CASE {cases} END AS fault")
        .filter("fault IS NOT NULL")
        .take(_MAX_ERROR_EXAMPLES)
    ):
        raise ValueError(
            f"invalid instrument settings: {'; '.join(row.fault for row in errors)}"
        )
    return instruments


def parse_timestamps(raw_bars: DataFrame) -> DataFrame:
    """Parse the ISO strings in the ``timestamp`` column; invalid values become null."""
    return derive_once(raw_bars, "timestamp", clock.parse_iso_timestamp("timestamp"))


def filter_valid_timestamps(raw_bars: DataFrame) -> DataFrame:
    """Parse ``timestamp`` and drop rows where it is null or invalid."""
    return parse_timestamps(raw_bars).filter("timestamp IS NOT NULL")


def with_local_time(
    bars: DataFrame, instruments: DataFrame, spread: str = "timestamp"
) -> DataFrame:
    """Add ``local_time``, the timestamp in the instrument's time zone; null for symbols not in ``instruments``."""
    joined_df = join_per_series(
        bars, instruments.select("symbol", "timezone"), "left", spread=spread
    )
    return derive(
        joined_df, local_time=clock.to_local_timestamp("timestamp", "timezone")
    ).drop("timezone")


def summarise_stored_bars(bars: DataFrame) -> DataFrame:
    """Return the stored bar count and latest timestamp for each symbol."""
    return bars.groupBy("symbol").agg(
        *named(stored_bars="count(*)", last_timestamp="max(timestamp)")
    )


def validate_bars(
    raw_bars: DataFrame, instruments: DataFrame, strict: bool = False
) -> DataFrame:
    """Count incoming rows and quality issues per instrument. If ``strict``, raise on any status other than ``ok``."""
    has_null = " OR ".join(f"{name} IS NULL" for name in OHLCV)
    grouped_bars = parse_timestamps(require_columns(raw_bars)).groupBy(*BAR_KEY)
    count_exprs = {
        "row_count": "sum(_rows)",
        "bad_timestamps": "sum(IF(timestamp IS NULL, _rows, 0))",
        "repeats": "sum(IF(timestamp IS NULL, 0, _rows - 1))",
        "incomplete": "sum(_incomplete)",
    }
    counts_by_key = grouped_bars.agg(
        *named(_rows="count(*)", _incomplete=f"count_if({has_null})")
    )
    report = instruments.join(
        counts_by_key.groupBy("symbol").agg(*named(count_exprs)), "symbol", "left"
    ).selectExpr(
        "symbol",
        *(f"coalesce({name}, 0) AS {name}" for name in count_exprs),
        "CASE WHEN row_count IS NULL THEN 'empty' WHEN bad_timestamps > 0 THEN 'null_timestamp' ELSE 'ok' END status",
    )
    if strict and (errors := report.filter("status <> 'ok'").take(_MAX_ERROR_EXAMPLES)):
        raise ValueError(
            f"unusable bars: {'; '.join(f'{row.symbol} is {row.status}' for row in errors)}"
        )
    return report


def reconcile(raw_bars: DataFrame, stored_bars: DataFrame) -> DataFrame:
    """Count matched, differing and new bars for each stored symbol, after deduplicating the incoming rows."""
    incoming = first_per_key(filter_valid_timestamps(raw_bars), BAR_KEY, ["row_id"])
    existing = stored_bars.selectExpr(*BAR_KEY, f"struct({', '.join(OHLCV)}) AS held")
    joined_df = join_per_series(incoming, summarise_stored_bars(stored_bars)).join(
        existing, list(BAR_KEY), "left"
    )
    values_match = " AND ".join(f"{name} <=> held.{name}" for name in OHLCV)
    return joined_df.groupBy("symbol").agg(
        *named(
            matched="count(held)",
            differing=f"count_if(held IS NOT NULL AND NOT ({values_match}))",
            max_close_gap="max(abs(close - held.close))",
            newer="count_if(timestamp > last_timestamp)",
            unmatched_older="count_if(held IS NULL AND timestamp <= last_timestamp)",
        )
    )


def feed_coverage(feed: DataFrame, precision: int = 14) -> DataFrame:
    """Return delivery counts and approximate distinct symbol and candle counts per UTC month, per year and overall.

    HyperLogLog sketches are built once per month and then merged. The relative error is about
    1.04 / sqrt(2 ** ``precision``).
    """
    valid_df = feed.filter("symbol IS NOT NULL AND timestamp IS NOT NULL")
    sketches = valid_df.groupBy(
        *named(_first_day=f"trunc({clock.utc_date('timestamp')}, 'month')")
    ).agg(
        *named(
            _deliveries="count(*)",
            _symbols=f"hll_sketch_agg(xxhash64(symbol), {precision})",
            _candles=f"hll_sketch_agg(xxhash64(symbol, timestamp), {precision})",
        )
    )
    periods = "explode(array(left(string(_first_day), 7), left(string(_first_day), 4), 'all')) AS period"
    estimates = {
        name: f"hll_sketch_estimate(hll_union_agg(_{name}))"
        for name in ("symbols", "candles")
    }
    return (
        sketches.selectExpr("*", periods)
        .groupBy("period")
        .agg(*named(deliveries="sum(_deliveries)", **estimates))
    )
