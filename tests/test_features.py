"""Tests for indicators (hand-computed cases and unusual window lengths) and feature table invariants."""

from dataclasses import replace

import numpy as np
import pytest

from barloom.functions import indicators, rolling
from barloom.functions.completeness import COMPLETENESS_STATUSES, classify_completeness
from barloom.functions.recipe import merge_recipes
from barloom.functions.sql import derive
from barloom.operators.averages import with_averages
from barloom.operators.chunks import ROW_INDEX, apply_recipe, add_row_index
from barloom.operators.features import add_features, feature_names
from barloom.settings import FeatureSettings
from barloom.sources.tables import read_table
from tests.comparing import as_pandas, assert_same_rows, values
from tests.market import at, make_bars, make_df, random_walk, stop

SMALL_FEATURE_SETTINGS = FeatureSettings(
    horizons=(2, 31),
    rolling_windows=(4, 11),
    lags=(1, 17),
    volatility_windows=(13,),
    atr_window=3,
    regime_window=7,
    swing_window=2,
    channel_window=5,
    breakout_atr_window=2,
    breakout_atr_baseline=4,
)


def candles(spark, *prices):
    return make_df(
        spark, [("A", at(5 * i), *ohlc, 1) for i, ohlc in enumerate(prices)], "bars"
    )


def test_candle_shape(spark):
    recipe = indicators.candle_shape()
    regular, flat = values(
        apply_recipe(candles(spark, (10, 15, 9, 12), (10, 10, 10, 10)), recipe),
        *recipe.outputs,
    )
    assert regular == pytest.approx((6, 2, 3, 1, 1 / 3, 1 / 2, 1 / 6, 1 / 2))
    assert flat == (None, 0, 0, 0, None, None, None, None)


def test_average_true_range_and_parkinson_volatility(spark):
    recipe = indicators.volatility(FeatureSettings(atr_window=2))
    bars = candles(spark, (11, 12, 10, 11), (14, 15, 14, 14.5), (14, 14, 9, 10))
    assert values(apply_recipe(bars, recipe), "atr") == [None, 3, 4.75]
    volatility_df = apply_recipe(candles(spark, (1, 2, 1, 1), (3, 6, 3, 3)), recipe)
    assert values(volatility_df, "parkinson_vol") == [
        None,
        pytest.approx(0.416277, abs=1e-6),
    ]


def test_exponential_moving_average(spark):
    bars = with_averages(
        make_df(spark, make_bars([None, 10, 11, 12, 11]), "bars"),
        FeatureSettings(fast_span=3),
    )
    assert values(apply_recipe(bars, indicators.trend()), "ema_fast") == [
        None,
        10,
        10.5,
        11.25,
        11.125,
    ]


def test_bullish_fair_value_gap_flags_rising_candle_below_earlier_low(spark):
    bars = candles(
        spark, (106, 107, 105, 106), (104, 105, 103, 104), (100, 103, 99, 102)
    )
    assert values(
        apply_recipe(bars, indicators.fair_value_gaps()), "bull_fvg", "bear_fvg"
    ) == [(0, 0), (0, 0), (1, 0)]


def test_moments_are_exact_for_constant_values_and_numerically_stable_for_large_values(
    spark,
):
    moments = rolling.Moments("close", 5, order=4)
    names = ("std", "zscore", "skewness", "kurtosis")
    recipe = moments.recipe.derive({name: getattr(moments, name) for name in names})
    closes = [0.1] * 5 + [1e12 + offset for offset in (1, 2, 4, 8, 16)]
    rows = values(
        apply_recipe(make_df(spark, make_bars(closes), "bars"), recipe), *names
    )
    assert rows[:5] == [(None,) * 4] * 4 + [(0, None, 0, -3)]
    assert rows[-1] == pytest.approx((6.099180, 1.606773, 1.325315, 1.303763), abs=1e-6)


@pytest.mark.parametrize("length", [1, 2, 3, 11, 37, 101, 234])
@pytest.mark.usefixtures("tiny_pieces")
def test_rolling_statistics_match_pandas_for_any_window_length(spark, length):
    rows = random_walk("A", 700, length)
    rows[300]["close"] = None
    moments = rolling.Moments("close", length, order=4)
    quantiles = rolling.Quantiles("close", length)
    stats = {
        name: getattr(rolling, name)("close", length)
        for name in ("earlier", "total", "lowest", "highest")
    }
    stats["correlation"] = rolling.correlation("close", "high", length)
    recipe = merge_recipes(
        *(stat.recipe.derive({name: stat.value}) for name, stat in stats.items()),
        moments.recipe.derive(
            {
                name: getattr(moments, name)
                for name in ("mean", "std", "skewness", "kurtosis")
            }
        ),
        quantiles.recipe.derive({"third": quantiles.at(1 / 3), "top": quantiles.at(1)}),
    )
    result = as_pandas(apply_recipe(make_df(spark, rows, "bars"), recipe))

    window = result.close.rolling(length)
    has_variance = (window.max() > window.min()) & (
        result.high.rolling(length).max() > result.high.rolling(length).min()
    )
    expected = {
        "earlier": result.close.shift(length),
        "total": window.sum(),
        "lowest": window.min(),
        "highest": window.max(),
        "correlation": window.corr(result.high).where(has_variance),
        "mean": window.mean(),
        "std": window.std(),
        "skewness": window.skew(),
        "kurtosis": window.kurt(),
        "third": window.quantile(1 / 3),
        "top": window.max(),
    }
    for name, column in expected.items():
        np.testing.assert_allclose(
            result[name].astype(float), column, rtol=0, atol=1e-6, err_msg=name
        )


@pytest.mark.usefixtures("tiny_pieces")
def test_row_index_is_contiguous_across_chunks(spark, awkward):
    bars = read_table(spark, awkward, "bars")
    for indexed in map(
        as_pandas,
        (
            add_row_index(bars),
            apply_recipe(bars, merge_recipes(ROW_INDEX, indicators.swings(50))),
        ),
    ):
        assert indexed.row_idx.tolist() == indexed.groupby("symbol").cumcount().tolist()


@pytest.mark.usefixtures("tiny_pieces")
def test_completeness_status_is_kept_iff_no_feature_is_null(spark, awkward):
    bars = with_averages(read_table(spark, awkward, "bars"), SMALL_FEATURE_SETTINGS)
    result = as_pandas(
        apply_recipe(
            bars,
            merge_recipes(
                indicators.all_features(SMALL_FEATURE_SETTINGS),
                classify_completeness(SMALL_FEATURE_SETTINGS),
            ),
        )
    )
    assert set(result.verdict) == set(COMPLETENESS_STATUSES)
    assert (result.verdict == "kept").tolist() == result[
        feature_names(SMALL_FEATURE_SETTINGS)
    ].notna().all(axis=1).tolist()


def test_features_have_no_lookahead_or_cross_symbol_leakage(spark):
    history = random_walk("A", 80, 1)
    history[20]["close"] = float("nan")
    extended = history + random_walk("A", 40, 2, at(400)) + random_walk("B", 90, 3)
    history_df, extended_df = (
        add_features(make_df(spark, rows, "bars"), SMALL_FEATURE_SETTINGS)
        for rows in (history, extended)
    )
    assert_same_rows(
        extended_df.where(f"symbol = 'A' AND timestamp < '{at(400)}Z'"), history_df
    )


def test_prealigned_macro_closes_add_correlation_features(spark):
    bars = derive(
        make_df(spark, random_walk("A", 70, 1), "bars"), vix_close="500 - 2 * close"
    )
    assert (
        values(add_features(bars, SMALL_FEATURE_SETTINGS), "vix_cor", "vix_cor_diff")
        == [pytest.approx((-1, 0), abs=1e-9)] * 10
    )


def test_default_feature_names():
    names = feature_names()
    assert len(names) == len(set(names)) == 215
    flags = [names[position - 1] for position in (204, 205, 212, 213)]
    assert flags == ["bull_fvg", "bear_fvg", "breakout_up", "breakout_down"]


def test_missing_columns_and_too_short_windows_are_rejected(spark):
    bars = make_df(spark, [], "bars")
    with pytest.raises(ValueError, match="high, volume"):
        add_features(bars.drop("high", "volume"))
    with pytest.raises(ValueError, match="no row can be complete"):
        add_features(bars, FeatureSettings(rolling_windows=(3,)))
