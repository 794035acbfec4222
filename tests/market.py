"""Test data builders. All data is synthetic, including the corrupt files and malformed strings."""

import datetime as dt
import lzma
import struct
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from barloom.schema import OHLCV, PRICES, SCHEMAS
from barloom.sources.tables import table_path

START = dt.datetime(2024, 1, 1)
_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float64()),
}


def at(minutes, start=START):
    """Return the timestamp ``minutes`` after ``start``. Naive datetimes are UTC throughout the tests."""
    return start + dt.timedelta(minutes=minutes)


def arrow(rows, schema):
    """Build an Arrow table from dicts or tuples. ``schema`` is a DDL string or the name of an input table."""
    columns = dict(column.split() for column in SCHEMAS.get(schema, schema).split(", "))
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()}),
    )


def make_df(spark, rows, schema):
    """Build a DataFrame from ``rows`` and ``schema``. See ``arrow`` for the accepted formats."""
    return spark.createDataFrame(arrow(rows, schema))


def make_instrument(symbol, **overrides):
    """Build a row of the instruments table from defaults and ``overrides``."""
    loading = {
        "timeframe": "M5",
        "start_year": 2024,
        "source": "broker",
        "price_scale": 1000,
        "fill_method": "ffill",
    }
    training = {"test_splits": 3, "rolling_window": 4000, "expanding_window": 4000}
    return {
        "symbol": symbol,
        "end_year": None,
        "timezone": "UTC",
        **loading,
        **training,
        **overrides,
    }


def make_bars(closes, symbol="A"):
    """Build five-minute bars with the given close prices and no other OHLCV values."""
    return [
        {"symbol": symbol, "timestamp": at(5 * i), "close": close}
        for i, close in enumerate(closes)
    ]


def random_walk(symbol, num_rows, seed, start=START, step=5, momentum=0.0):
    """Generate valid bars whose returns follow an AR(1) process with coefficient ``momentum``."""
    rng = np.random.default_rng(seed)
    close = 100.0
    bar_return = 0.0
    bars = []
    for i in range(num_rows):
        bar_return = momentum * bar_return + rng.normal(0, 0.002)
        open_price = close
        close = round(close * (1 + bar_return), 2)
        high = max(open_price, close) + rng.uniform(0.01, 0.1)
        low = min(open_price, close) - rng.uniform(0.01, 0.1)
        candle = (
            open_price,
            round(high, 2),
            round(low, 2),
            close,
            int(rng.integers(1, 500)),
        )
        bars.append(
            {
                "symbol": symbol,
                "timestamp": at(step * i, start),
                **dict(zip(OHLCV, candle)),
            }
        )
    return bars


def make_day_file(records, lzma_format=lzma.FORMAT_ALONE):
    """Encode (offset, open, close, low, high, volume) records as the compressed bytes of a day file."""
    return lzma.compress(
        b"".join(struct.pack(">6i", *record) for record in records), lzma_format
    )


def stop(*_):
    """Raise an error to simulate a job being killed at this step."""
    raise RuntimeError("stopped on purpose")


def write_tables(data_dir, tables):
    """Write all input tables to ``data_dir`` and return its path. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        rows = list(tables.get(name, []))
        np.random.default_rng(0).shuffle(rows)
        pq.write_table(arrow(rows, name), table_path(str(data_dir), name))
    return str(data_dir)


@cache
def awkward_tables():
    """Build small input tables covering every data quality issue that the library handles."""
    rng = np.random.default_rng(11)
    bars = _make_edge_case_bars()
    instruments = [
        make_instrument(
            "LONG",
            timeframe="M1",
            rolling_window=150,
            expanding_window=101,
            timezone="America/New_York",
        ),
        make_instrument(
            "HOLES",
            timeframe="m5",
            fill_method="bfill",
            source="archive",
            rolling_window=40,
            test_splits=2,
        ),
        make_instrument(
            "OLD-6912",
            start_year=1969,
            end_year=1970,
            fill_method="none",
            timezone="Asia/Kolkata",
        ),
        make_instrument(
            "JUMP_otc",
            timeframe="M7",
            test_splits=9,
            rolling_window=22,
            expanding_window=25,
        ),
        make_instrument("NULLS.mini", test_splits=0, timezone="Europe/London"),
        make_instrument("ONE", start_year=2022, end_year=2023),
        make_instrument("NEW", start_year=2025),
        make_instrument("UNSTORED", source="archive"),
    ]
    return {
        "instruments": instruments,
        "bars": bars,
        "broker_bars": _make_edge_case_broker_bars(rng, bars),
        "minute_bars": _make_edge_case_feed(rng),
        "macro_quotes": _make_edge_case_quotes(rng),
        "predictions": _make_edge_case_predictions(rng, bars),
        "csv_files": _make_edge_case_csv_files(),
        "day_files": _make_edge_case_day_files(rng),
    }


_DST_TRANSITION = dt.datetime(2024, 3, 9, 22)


def _make_edge_case_bars():
    long_bars = random_walk("LONG", 1640, 1, _DST_TRANSITION, step=1, momentum=0.6)
    for i in range(300, 330):
        long_bars[i] |= {price: long_bars[299][price] for price in PRICES} | {
            "volume": 0
        }
    long_bars[380]["high"] = long_bars[380]["low"]
    long_bars[390] |= {"high": long_bars[390]["low"], "low": long_bars[390]["high"]}
    for i, column, value in [
        (420, "open", None),
        (440, "high", None),
        (480, "low", 0.0),
        (520, "volume", None),
    ]:
        long_bars[i][column] = value
    long_bars[560]["close"], long_bars[565]["close"] = None, 0.0
    del long_bars[800:1500]

    gap_bars = random_walk("HOLES", 900, 2, dt.datetime(2023, 12, 30, 20))
    gap_bars = gap_bars[:150] + gap_bars[160:400:30] + gap_bars[800:]
    gap_bars[70]["timestamp"] += dt.timedelta(seconds=61, microseconds=250)
    gap_bars[3]["low"] = gap_bars[-1]["close"] = None

    jump_bars = random_walk("JUMP_otc", 130, 3, step=7)
    for i, close in [
        (40, 100.0),
        (43, 200.0),
        (60, 100.0),
        (63, 350.0),
        (90, 100.0),
        (93, 400.0),
    ]:
        jump_bars[i]["close"] = close

    null_bars = random_walk("NULLS.mini", 260, 4)
    for i in [*range(25), *range(60, 190), *range(200, 260, 7)]:
        null_bars[i] |= dict.fromkeys(PRICES)

    epoch_bars = random_walk("OLD-6912", 140, 5, dt.datetime(1969, 12, 31, 18))
    del epoch_bars[50:54]
    return (
        long_bars
        + gap_bars
        + jump_bars
        + null_bars
        + epoch_bars
        + random_walk("ONE", 1, 6)
        + random_walk("unlisted", 110, 7)
    )


def _make_edge_case_broker_bars(rng, bars):
    formatters = [
        lambda time: f"{time}",
        lambda time: f"  {time:%Y-%m-%dT%H:%M:%S}Z ",
        lambda time: f"{time:%Y-%m-%dT%H:%M:%S}.000",
        lambda time: f"{at(330, time)}+05:30",
        lambda time: f"{at(-300, time)}-05:00",
    ]
    malformed = [
        None,
        "",
        "n/a",
        "2024-02-30 00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01",
        "2024-01-01 00:00:00\n",
    ]
    malformed += [
        "2024-01-01 00:00:60",
        "2024-01-01 00:00:00.1234567",
        "2024-1-1 0:00:00",
        "2024-01-01 00:00:00 UTC",
    ]
    rows = [bar for bar in bars if bar["symbol"] == "LONG"][-20:]
    rows += random_walk("LONG", 200, 8, rows[10]["timestamp"], step=1)
    rows += random_walk("HOLES", 30, 9, dt.datetime(2024, 1, 3)) + random_walk(
        "NULLS.mini", 50, 10, at(-100)
    )
    rows += random_walk("NEW", 60, 11, dt.datetime(2025, 5, 1)) + random_walk(
        "NEW", 9, 12, dt.datetime(2025, 5, 2), 7
    )
    rows = [row for row in rows if rng.random() > 0.15]
    rows += (
        random_walk("JUMP_otc", 20, 13, at(2))
        + random_walk("long", 3, 14)
        + random_walk("LONG ", 3, 15)
    )
    rows += random_walk("ONE", 12, 16)
    raw_rows = [
        row | {"timestamp": rng.choice(formatters)(row["timestamp"])} for row in rows
    ]
    raw_rows += [rows[0] | {"timestamp": text} for text in malformed]
    ids = rng.permutation(len(raw_rows))
    return [
        _inject_nulls(rng, row, OHLCV, 0.06) | {"row_id": int(row_id)}
        for row, row_id in zip(raw_rows, ids)
    ]


def _make_edge_case_feed(rng):
    candles = random_walk("A", 400, 20, at(-200), step=1) + random_walk(
        "a", 90, 21, dt.datetime(1969, 12, 31, 23), 1.5
    )
    candles += random_walk("A", 60, 22, at(-30), step=1) + random_walk(
        "B", 40, 23, step=2000
    )
    ids = rng.permutation(len(candles))
    rows = [
        _inject_nulls(
            rng, _inject_nulls(rng, candle, OHLCV, 0.2), ("symbol", "timestamp"), 0.02
        )
        | {"message_id": int(message_id), "received_at": at(int(rng.integers(1000)))}
        for candle, message_id in zip(candles, ids)
    ]
    return rows + rows[::9] + [rows[5]] * 200


def _make_edge_case_quotes(rng):
    quotes = []
    for series, count, start in [
        ("dxy", 500, _DST_TRANSITION),
        ("vix", 40, _DST_TRANSITION),
        ("spx", 300, _DST_TRANSITION),
    ]:
        quotes += [
            (series, at(int(minute) / 2, start))
            for minute in rng.integers(0, 3300, count)
        ]
        quotes += [
            (series, at(int(minute))) for minute in rng.integers(-900, 2500, count // 4)
        ]
    quotes += [("DXY", at(5)), ("freight", at(10))]
    ids = rng.permutation(len(quotes))
    rows = [
        _inject_nulls(rng, {"close": round(rng.normal(100, 2), 2)}, ["close"], 0.1)
        | {"quote_id": int(quote_id), "series": series, "timestamp": time}
        for (series, time), quote_id in zip(quotes, ids)
    ]
    return [
        *rows,
        {"quote_id": -1, "series": "us10y", "timestamp": START, "close": None},
    ]


def _make_edge_case_predictions(rng, bars):
    def get_timestamps(symbol):
        return [bar["timestamp"] for bar in bars if bar["symbol"] == symbol]

    def generate_positions(count):
        return np.repeat(rng.integers(-1, 2, count), rng.geometric(0.08, count))[:count]

    runs = [
        (
            "LONG",
            "boosting",
            "rolling",
            get_timestamps("LONG")[250:],
            generate_positions(690),
            150,
        ),
        (
            "LONG",
            "boosting",
            "expanding",
            get_timestamps("LONG")[::3],
            rng.integers(-1, 2, 400),
            70,
        ),
        (
            "LONG",
            "random_forest",
            "rolling",
            [at(30 * i, _DST_TRANSITION) for i in range(61)],
            [1] * 61,
            20,
        ),
        (
            "JUMP_otc",
            "boosting",
            "rolling",
            get_timestamps("JUMP_otc")[45:],
            [-1] * 85,
            15,
        ),
        (
            "JUMP_otc",
            "boosting",
            "expanding",
            get_timestamps("JUMP_otc")[60:],
            [-1] * 70,
            100,
        ),
        (
            "JUMP_otc",
            "random_forest",
            "rolling",
            get_timestamps("JUMP_otc")[40:],
            [-1] * 90,
            100,
        ),
        (
            "NULLS.mini",
            "boosting",
            "rolling",
            get_timestamps("NULLS.mini"),
            [0] * 260,
            100,
        ),
        ("NO-BARS", "boosting", "rolling", [START], [1], 1),
    ]
    return [
        (
            symbol,
            model,
            strategy,
            1 + i // fold_size,
            time,
            int(rng.integers(-1, 2)),
            int(position),
        )
        for symbol, model, strategy, timestamps, positions, fold_size in runs
        for i, (time, position) in enumerate(zip(timestamps, positions))
    ]


def _make_edge_case_csv_files():
    header = "timestamp,open,high,low,close,volume"
    line = "2025-05-01 00:05:00+00:00,1.5,2.5,0.5,2.0,7"
    later_ts = "2025-06-01 00:00:00"
    return [
        (
            "b/NEW_M5.csv",
            f"{header}\n{line}\n{line}\n\n{later_ts},n/a,,3,4\n{later_ts},5,6,7,8,9\nsoon,1,1,1,1,1\n",
        ),
        (
            "a/NEW_m5.csv",
            f"note,volume,close,low,high,open,timestamp\r\ngeprüft,3,4,5,6,7,{later_ts}+02:00\r\n",
        ),
        (
            "c/NEW_M5.csv",
            f"{header}\n{later_ts},9,9,9,9,9\n2025-05-31T22:00:00Z,9,9,9,9,n/a",
        ),
        ("a/NEW_M15.csv", f"{header}\n2025-07-01 00:00:00,1,2,3,4,5"),
        ("JUMP_otc_M7.csv", f"{header}\n{START},1,2,3,4,5\n{line}"),
        ("a/OTHER_M5.csv", f"{header}\n{line}"),
        ("a/ONE_M5.csv", f"{header}\n{line}\n{line},extra"),
        ("b/ONE_M5.csv", f"{header.replace('timestamp', 'time')}\n{line}"),
        ("c/ONE_M5.csv.bak", f"{header}\n{line}"),
        ("d/ONE_M5.csv", ""),
        ("e/ONE_M5.csv", header),
        ("f_g/ONE.csv", f"{header}\n{line}"),
    ]


def _make_edge_case_day_files(rng):
    def make_records(count, *extra_minutes):
        minutes = [*rng.integers(0, 1440, count), *extra_minutes]
        return [
            (int(minute) * 60_000, *map(int, rng.integers(1, 200_000, 5)))
            for minute in minutes
        ]

    contents = {
        "HOLES/2024-01-02.bi5": make_day_file(make_records(50)),
        "HOLES/2024-01-03.bi5": make_day_file(
            make_records(200, -70, 1440, 1447), lzma.FORMAT_XZ
        ),
        "HOLES/2024-01-04.bi5": make_day_file(sorted(make_records(100, 0, 6))),
        "HOLES/2024-01-05.bi5": b"",
        "HOLES/2024-01-06.bi5": b"<html>not found</html>",
        "HOLES/2024-01-07.bi5": make_day_file(make_records(50))[:-9],
        "HOLES/2024-01-08.bi5": lzma.compress(bytes(30)),
        "HOLES/2024-01-09.bi5": make_day_file([]),
        "HOLES/2024-02-30.bi5": make_day_file(make_records(5)),
        "HOLES/2024-01-10.bi5.tmp": make_day_file(make_records(5)),
        "holes/2024-01-11.bi5": make_day_file(make_records(5)),
        "LONG/2024-03-12.bi5": make_day_file(make_records(30)),
        "OLD-6912/1969-12-31.bi5": make_day_file(make_records(20)),
        "OLD-6912/1970-01-02.bi5": make_day_file(make_records(20)),
        "OLD-6912/1971-01-01.bi5": make_day_file(make_records(20)),
        "JUMP_otc/2024-01-02.bi5": make_day_file(make_records(60, -3)),
        "JUMP_otc/2024-01-08.bi5": make_day_file(make_records(60, 1450)),
        "UNSTORED/2023-12-31.bi5": make_day_file(make_records(20)),
        "UNSTORED/2024-01-01.bi5": make_day_file(make_records(20)),
    }
    return [
        (path, content, at(-age_minutes))
        for age_minutes, (path, content) in enumerate(contents.items())
    ]


def _inject_nulls(rng, row, columns, null_rate):
    return row | {column: None for column in columns if rng.random() < null_rate}
