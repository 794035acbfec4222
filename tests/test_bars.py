"""Tests for bar resampling, regularisation and alignment against hand-computed results."""

import datetime as dt

import pytest
from barloom.operators.resample import resample, resample_many
from tests.comparing import assert_same_rows, values
from tests.market import at, make_df, random_walk


def make_candle(minute, price, volume=1):
    return ("A", at(minute), price, price, price, price, volume)


def test_timeframes_that_do_not_divide_a_day_restart_at_midnight(spark):
    candles = make_df(
        spark,
        [
            make_candle(-6, 1),
            make_candle(-5, 2),
            make_candle(-1, 3),
            make_candle(0, 4),
            make_candle(7, 5),
        ],
        "bars",
    )
    bars = values(resample(candles, "m7"), "timestamp", "open", "close")
    assert bars == [(at(-12), 1, 1), (at(-5), 2, 3), (at(0), 4, 4), (at(7), 5, 5)]


def test_resample_many_matches_resample_for_each_timeframe(spark):
    candles = make_df(spark, random_walk("A", 300, 1, step=47), "bars")
    resampled = resample_many(candles, ["H5", "D2", "H36"])
    for timeframe in ("H5", "D2", "H36"):
        assert_same_rows(
            resampled.filter(f"timeframe = '{timeframe}'").drop("timeframe"),
            resample(candles, timeframe),
        )


@pytest.mark.parametrize("timeframe", ["W1", "M0", "5", "M5 "])
def test_unsupported_timeframes_are_rejected(spark, timeframe):
    with pytest.raises(ValueError, match="unsupported timeframe"):
        resample_many(make_df(spark, [], "bars"), ["M1", timeframe])
