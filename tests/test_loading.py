"""Tests for day file decoding and load jobs against a row-by-row Python reference implementation."""

import datetime as dt
import logging
import lzma
import struct
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from barloom.operators import quality
from barloom.queries import loading as queries
from barloom.schema import BAR_COLUMNS, OHLCV_SCHEMA, PRICES, SCHEMAS
from barloom.settings import LoadSettings
from barloom.sources.tables import read_tables
from tests.comparing import assert_same_rows, values
from tests.market import (
    arrow,
    at,
    awkward_tables,
    make_day_file,
    make_instrument,
    random_walk,
    stop,
    write_tables,
)

SETTINGS = LoadSettings(current_year=2025)
INSTRUMENTS = {row["symbol"]: row for row in awkward_tables()["instruments"]}
CANDLE_RECORDS = [
    (0, 2000000, 2001000, 1999000, 2002000, 10),
    (60000, 2001000, 2003000, 2000500, 2004000, 5),
    (600000, 2003000, 2002000, 2001000, 2003500, 7),
]


def get_bar_interval(symbol):
    return dt.timedelta(minutes=int(INSTRUMENTS[symbol]["timeframe"][1:]))


def decode_reference_candles():
    for path, content, _ in awkward_tables()["day_files"]:
        symbol, filename = path.split("/")
        try:
            midnight, scale = (
                dt.datetime.strptime(filename, "%Y-%m-%d.bi5"),
                INSTRUMENTS[symbol]["price_scale"],
            )
            payload = lzma.decompress(content)
        except (ValueError, KeyError, lzma.LZMAError):
            continue
        for position in range(0 if len(payload) % 24 else len(payload) // 24):
            offset, *prices, volume = struct.unpack_from(">6i", payload, 24 * position)
            candle = {
                column: price / scale
                for column, price in zip(("open", "close", "low", "high"), prices)
            }
            metadata = {
                "symbol": symbol,
                "day": midnight.date(),
                "position": position,
                "midnight": midnight,
            }
            yield metadata | candle | {
                "timestamp": midnight + dt.timedelta(milliseconds=offset),
                "volume": volume,
            }


def build_reference_day_bars():
    bars = {}
    for candle in sorted(
        decode_reference_candles(),
        key=lambda row: (row["day"], row["timestamp"], row["position"]),
    ):
        start = candle["timestamp"] - (
            candle["timestamp"] - candle["midnight"]
        ) % get_bar_interval(candle["symbol"])
        bar = bars.setdefault(
            (candle["symbol"], candle["day"], start),
            candle | {"timestamp": start, "volume": 0},
        )
        bar["high"], bar["low"] = max(bar["high"], candle["high"]), min(
            bar["low"], candle["low"]
        )
        bar["close"], bar["volume"] = candle["close"], bar["volume"] + candle["volume"]
    return list(bars.values())


def build_reference_series(symbol, stored, delivered):
    instrument = INSTRUMENTS[symbol]
    stored = [row for row in stored if row["symbol"] == symbol]
    watermark = max((row["timestamp"] for row in stored), default=None)
    new = [
        row
        for row in delivered
        if row["symbol"] == symbol
        and row["timestamp"] >= (watermark or dt.datetime.min)
    ]
    if not new or instrument["source"] == "archive":
        cutoff = (
            watermark.date()
            if watermark
            else dt.date(instrument["start_year"] - 1, 12, 31)
        )
        archived = [
            bar for bar in build_reference_day_bars() if bar["symbol"] == symbol
        ]
        new = [
            bar
            for bar in archived
            if bar["day"] > cutoff
            and bar["day"].year <= (instrument["end_year"] or 2025)
        ]
    if not (deduped := {row["timestamp"]: row for row in reversed(stored + new)}):
        return []
    time_grid = [
        min(deduped) + n * get_bar_interval(symbol)
        for n in range((max(deduped) - min(deduped)) // get_bar_interval(symbol) + 1)
    ]
    series = [
        dict(deduped.get(ts, {"symbol": symbol, "timestamp": ts, "volume": 0}))
        for ts in time_grid
    ]
    if instrument["fill_method"] != "none" and not deduped.keys() >= set(time_grid):
        ordered = series if instrument["fill_method"] == "ffill" else series[::-1]
        for source_row, row in zip(ordered, ordered[1:]):
            row |= {
                column: source_row.get(column)
                for column in PRICES
                if row.get(column) is None
            }
    return series


def build_reference_store(stored=(), delivered=()):
    return arrow(
        [
            row
            for symbol in INSTRUMENTS
            for row in build_reference_series(symbol, stored, delivered)
        ],
        "bars",
    )


def assert_stored_copies_match(spark, store_dir, expected):
    csv_df = spark.read.csv(
        f"{store_dir}/bars_csv",
        f"{SCHEMAS['bars']}, timeframe string",
        header=True,
        enforceSchema=False,
    )
    for stored_df in (spark.read.parquet(f"{store_dir}/bars"), csv_df):
        assert stored_df.columns == [*BAR_COLUMNS, "timeframe", "year", "bucket"]
        assert_same_rows(stored_df.select(*BAR_COLUMNS), expected)


def to_delivered_rows(bars):
    return [
        row | {"row_id": row_id, "timestamp": str(row["timestamp"])}
        for row_id, row in enumerate(bars)
    ]


def corrupt_file(file_uri):
    """Overwrite a file created by the test with invalid bytes."""
    Path(urlparse(file_uri).path).write_bytes(b"damaged on purpose")


def test_day_bars_match_reference(spark, awkward):
    schema = f"symbol string, day date, timestamp timestamp, {OHLCV_SCHEMA}"
    assert_same_rows(
        queries.build_day_bar_cache(spark, awkward),
        arrow(build_reference_day_bars(), schema),
    )


def test_audit_reports_status_of_each_invalid_file(spark, awkward):
    audit_df = queries.audit_day_files(spark, awkward)
    assert dict(
        values(audit_df.filter("status <> 'ok'"), "path", "status", order="path")
    ) == {
        "HOLES/2024-01-05.bi5": "empty",
        "HOLES/2024-01-06.bi5": "not_lzma",
        "HOLES/2024-01-07.bi5": "not_lzma",
        "HOLES/2024-01-08.bi5": "partial_record",
        "HOLES/2024-01-09.bi5": "no_records",
        "HOLES/2024-02-30.bi5": "bad_path",
        "HOLES/2024-01-10.bi5.tmp": "bad_path",
        "holes/2024-01-11.bi5": "unknown_symbol",
    }
    details = values(
        audit_df.filter("status <> 'ok'"),
        "records",
        "repeated_offsets",
        "in_order",
        order="path",
    )
    assert set(details) == {(None, None, None)}


@pytest.mark.usefixtures("tiny_pieces")
def test_backfill_matches_reference(spark, awkward):
    assert_same_rows(
        queries.backfill_bar_store(spark, awkward), build_reference_store()
    )


def test_incremental_load_reports_added_and_revised_rows(spark, tmp_path):
    stored = random_walk("A", 4, 1)
    stored[2]["close"] = None
    tables = {
        "instruments": [
            make_instrument("A"),
            make_instrument("B"),
            make_instrument("IDLE"),
        ],
        "bars": stored + random_walk("IDLE", 3, 2),
        "day_files": [("B/2024-01-01.bi5", b"")],
        "later_broker_bars": to_delivered_rows(random_walk("A", 6, 3)[3::2]),
        "later_day_files": [
            (f"B/2024-01-0{day}.bi5", make_day_file(CANDLE_RECORDS[:1]))
            for day in (1, 2)
        ],
    }
    changed_df = queries.refresh_changed_rows(
        spark, write_tables(tmp_path / "tables", tables)
    )
    assert (
        changed_df.columns == [*BAR_COLUMNS, "change"]
        and values(changed_df, "close")[0] == stored[1]["close"]
    )
    assert values(changed_df, "symbol", "timestamp", "change") == [
        ("A", at(10), "revised"),
        ("A", at(20), "added"),
        ("A", at(25), "added"),
        ("B", at(1440), "added"),
    ]


def test_validation_reports_missing_columns_and_supports_strict_mode(spark, awkward):
    raw_bars_df, instruments_df = read_tables(
        spark, awkward, "broker_bars", "instruments"
    )
    with pytest.raises(ValueError, match="low, volume"):
        quality.validate_bars(raw_bars_df.drop("low", "volume"), instruments_df)
    with pytest.raises(ValueError, match="LONG is null_timestamp"):
        quality.validate_bars(raw_bars_df, instruments_df, strict=True)
    assert (
        quality.validate_bars(
            raw_bars_df, instruments_df.filter("symbol = 'NEW'"), strict=True
        ).count()
        == 1
    )
