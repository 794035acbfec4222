"""Technical indicators, one recipe per family. Windows are row-based rather than time-based and never look ahead."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cache
from math import log

from barloom.functions import clock
from barloom.functions.recipe import Recipe, lag_expr, merge_recipes
from barloom.functions.rolling import (
    Moments,
    Quantiles,
    correlation,
    earlier,
    highest,
    lowest,
    total,
)
from barloom.functions.sql import double, flag, ratio
from barloom.settings import FeatureSettings

# Differences within these tolerances are floating-point noise and must not affect a flag or a class.
REGIME_TOLERANCE = 1e-12
TREND_TOLERANCE = 1e-9
VOLATILITY_TOLERANCE = 1e-9

_CLOSE_RATIO = ratio("close", lag_expr("close", 1))
_PREV_CLOSE_DISTANCES = ", ".join(
    f"abs({price} - {lag_expr('close', 1)})" for price in ("high", "low")
)

# Intermediate columns shared by several indicator families.
RETURNS = (
    Recipe()
    .recall([("close", 1)])
    .derive({"_return": f"{_CLOSE_RATIO} - 1D", "_log_return": f"ln({_CLOSE_RATIO})"})
)
TRUE_RANGE = (
    Recipe()
    .recall([("close", 1)])
    .derive({"_true_range": f"greatest(high - low, {_PREV_CLOSE_DISTANCES})"})
)
VOLUME = Recipe().derive({"_volume": "double(volume)"})


def horizon_returns(horizons: Iterable[int]) -> Recipe:
    """Compute simple and log returns over one bar and over each horizon."""
    recipes = []
    for suffix, offset in [
        ("", 1),
        *((f"_{horizon}", horizon) for horizon in horizons),
    ]:
        lagged_close = earlier("close", offset)
        price_ratio = ratio("close", lagged_close.value)
        returns = {
            f"return{suffix}": f"{price_ratio} - 1D",
            f"log_return{suffix}": f"ln({price_ratio})",
        }
        recipes.append(lagged_close.recipe.derive(returns))
    return merge_recipes(*recipes)


def candle_shape() -> Recipe:
    """Compute the candle's range, body, wicks and their ratios. The range and ratios are null when high equals low."""
    candle_range = "IF(high = low, NULL, high - low)"
    parts = {
        "body": "abs(close - open)",
        "upper_wick": "(high - greatest(open, close))",
        "lower_wick": "(least(open, close) - low)",
    }
    ratios = {
        f"{name}_ratio": f"{part} / {candle_range}" for name, part in parts.items()
    }
    return Recipe().derive(
        {
            "range": candle_range,
            **parts,
            **ratios,
            "close_position": f"(close - low) / {candle_range}",
        }
    )


def price_stats(length: int) -> Recipe:
    """Compute the rolling mean, standard deviation, minimum and maximum of the close."""
    moments = Moments("close", length)
    low = lowest("close", length)
    high = highest("close", length)
    stats = {
        "mean": moments.mean,
        "std": moments.std,
        "min": low.value,
        "max": high.value,
    }
    return merge_recipes(moments.recipe, low.recipe, high.recipe).derive(
        _name_window_stats("rolling", length, stats)
    )


def return_stats(length: int) -> Recipe:
    """Compute the rolling mean, standard deviation and z-score of one-bar returns."""
    moments = Moments("_return", length)
    stats = {"mean": moments.mean, "std": moments.std, "zscore": moments.zscore}
    return RETURNS.then(moments.recipe).derive(
        _name_window_stats("return", length, stats)
    )


def return_shape(length: int) -> Recipe:
    """Compute the rolling bias-corrected skewness and excess kurtosis of one-bar returns."""
    moments = Moments("_return", length, order=4)
    stats = {"skew": moments.skewness, "kurt": moments.kurtosis}
    return RETURNS.then(moments.recipe).derive(
        _name_window_stats("return", length, stats)
    )


def volume_stats(length: int) -> Recipe:
    """Compute the rolling mean, standard deviation and z-score of volume."""
    moments = Moments("_volume", length)
    stats = {"mean": moments.mean, "std": moments.std, "zscore": moments.zscore}
    return VOLUME.then(moments.recipe).derive(
        _name_window_stats("volume", length, stats)
    )


def volatility(settings: FeatureSettings) -> Recipe:
    """Compute rolling standard deviations of log returns, the simple average true range and Parkinson volatility."""
    realised = [
        Moments("_log_return", length) for length in settings.volatility_windows
    ]
    range_sum = total("_true_range", settings.atr_window)
    spread_sum = total("_log_spread", settings.atr_window)
    return merge_recipes(
        *(
            RETURNS.then(moments.recipe).derive(
                {f"volatility_{moments.length}": moments.std}
            )
            for moments in realised
        ),
        TRUE_RANGE.then(range_sum.recipe).derive(
            {"atr": f"{range_sum.value} / {double(settings.atr_window)}"}
        ),
        Recipe()
        .derive({"_log_spread": f"pow(ln({ratio('high', 'low')}), 2)"})
        .then(spread_sum.recipe)
        .derive(
            {
                "parkinson_vol": f"sqrt({spread_sum.value} / {double(4 * log(2) * settings.atr_window)})"
            }
        ),
    )


def lagged(offsets: Iterable[int]) -> Recipe:
    """Add lagged return, log return and volume columns for each offset."""
    sources = {"return": RETURNS, "log_return": RETURNS, "volume": VOLUME}
    lags = [(name, k, earlier(f"_{name}", k)) for k in offsets for name in sources]
    return merge_recipes(
        *(
            sources[name].then(lag.recipe).derive({f"{name}_lag_{k}": lag.value})
            for name, k, lag in lags
        )
    )


def calendar_features() -> Recipe:
    """Add the UTC time of day, weekday (Monday is 0) and trading-session flags."""
    weekday = f"weekday({clock.utc_date('timestamp')})"
    fields = {
        "hour": clock.utc_hour("timestamp"),
        "minute": clock.utc_minute("timestamp"),
        "day_of_week": weekday,
        "is_weekend": flag(f"{weekday} >= 5"),
    }
    sessions = {
        f"session_{name}": flag(clock.in_session("timestamp", name))
        for name in clock.SESSION_HOURS
    }
    return Recipe().derive(fields | sessions)


def regime_measures(length: int) -> Recipe:
    """Add intermediate columns for the rolling standard deviation (``_vol``) and mean (``_trend``) of log returns."""
    moments = Moments("_log_return", length)
    return RETURNS.then(moments.recipe).derive(
        {"_vol": moments.std, "_trend": moments.mean}
    )


def regimes(settings: FeatureSettings) -> Recipe:
    """Classify volatility and trend as low (0), normal (1) or high (2) relative to their rolling quantiles."""
    tolerance = double(REGIME_TOLERANCE)
    recipes = []
    for measure in ("vol", "trend"):
        quantiles = Quantiles(f"_{measure}", settings.regime_window)
        low, high = map(quantiles.at, settings.regime_quantiles)
        regime = f"IF({low} - _{measure} > {tolerance}, 0, IF(_{measure} - {high} > {tolerance}, 2, 1))"
        recipes.append(quantiles.recipe.derive({f"{measure}_regime": regime}))
    return regime_measures(settings.regime_window).then(merge_recipes(*recipes))


def trend() -> Recipe:
    """Compute the MACD lines and trend direction. Requires the EMA columns ``_fast``, ``_slow`` and ``_signal``."""
    macd = "(_fast - _slow)"
    return Recipe().derive(
        {
            "ema_fast": "_fast",
            "ema_slow": "_slow",
            "macd": macd,
            "macd_signal": "_signal",
            "macd_hist": f"{macd} - _signal",
            "trend_dir": f"IF(abs({macd}) > {double(TREND_TOLERANCE)} * abs(_slow), CAST(signum({macd}) AS INT), 0)",
        }
    )


def fair_value_gaps() -> Recipe:
    """Flag fair-value gaps: candles fully below (bull) or above (bear) the one two bars earlier that move toward it."""
    flags = {
        "bull_fvg": flag(f"{lag_expr('low', 2)} > high AND close > open"),
        "bear_fvg": flag(f"{lag_expr('high', 2)} < low AND close < open"),
    }
    return Recipe().recall([("low", 2), ("high", 2)]).derive(flags)


def swings(length: int) -> Recipe:
    """Compute the swing high and low of the preceding bars, and flag whether the close is within each bound."""
    high, low, extremes = _preceding_extremes(length)
    flags = {
        "in_bull_ob": flag(f"close >= {low}"),
        "in_bear_ob": flag(f"close <= {high}"),
    }
    return extremes.derive({"swing_high": high, "swing_low": low, **flags})


def price_channel(length: int) -> Recipe:
    """Compute the Donchian channel of the preceding bars, and flag closes outside it as breakouts."""
    high, low, extremes = _preceding_extremes(length)
    flags = {
        "breakout_up": flag(f"close > {high}"),
        "breakout_down": flag(f"close < {low}"),
    }
    return extremes.derive({"donchian_high": high, "donchian_low": low, **flags})


def breakouts(settings: FeatureSettings) -> Recipe:
    """Extend ``price_channel`` with strong-breakout flags, set when the average true range exceeds its rolling mean."""
    high, low, extremes = _preceding_extremes(settings.channel_window)
    range_sum = total("_true_range", settings.breakout_atr_window)
    baseline_sum = total("_ranges", settings.breakout_atr_baseline)
    baseline_mean = f"({baseline_sum.value} / {double(settings.breakout_atr_baseline)})"
    above_baseline = (
        f"_ranges - {baseline_mean} > {double(VOLATILITY_TOLERANCE)} * {baseline_mean}"
    )
    strong_flags = {
        "strong_break_up": flag(f"close > {high} AND {above_baseline}"),
        "strong_break_down": flag(f"close < {low} AND {above_baseline}"),
    }
    atr_recipe = (
        TRUE_RANGE.then(range_sum.recipe)
        .derive({"_ranges": range_sum.value})
        .then(baseline_sum.recipe)
    )
    return merge_recipes(
        price_channel(settings.channel_window),
        merge_recipes(extremes, atr_recipe).derive(strong_flags),
    )


def macro_correlations(series: Iterable[str], length: int) -> Recipe:
    """Compute the close's rolling correlation with each ``<series>_close``, on price levels, and its one-bar change."""
    recipes = []
    for name in series:
        (value, recipe), column = (
            correlation("close", f"{name}_close", length),
            f"{name}_cor",
        )
        corr_recipe = recipe.derive({column: value})
        recipes.append(
            corr_recipe.recall([(column, 1)]).derive(
                {f"{column}_diff": f"{column} - {lag_expr(column, 1)}"}
            )
        )
    return merge_recipes(*recipes)


@cache
def all_features(settings: FeatureSettings) -> Recipe:
    """Combine all indicator families that depend only on the bars, in the feature table's column order."""
    rolling_families = (price_stats, return_stats, return_shape, volume_stats)
    return merge_recipes(
        horizon_returns(settings.horizons),
        candle_shape(),
        *(
            family(length)
            for length in settings.rolling_windows
            for family in rolling_families
        ),
        volatility(settings),
        lagged(settings.lags),
        calendar_features(),
        regimes(settings),
        trend(),
        fair_value_gaps(),
        swings(settings.swing_window),
        breakouts(settings),
    )


def _name_window_stats(
    prefix: str, length: int, stats: dict[str, str]
) -> dict[str, str]:
    return {
        f"{prefix}_{statistic}_{length}": expression
        for statistic, expression in stats.items()
    }


def _preceding_extremes(length: int) -> tuple[str, str, Recipe]:
    """Return expressions for the highest high and lowest low of the preceding bars, and the recipe they depend on."""
    lag_columns = {"_last_high": lag_expr("high", 1), "_last_low": lag_expr("low", 1)}
    lag_recipe = Recipe().recall([("high", 1), ("low", 1)]).derive(lag_columns)
    high = highest("_last_high", length)
    low = lowest("_last_low", length)
    return (
        high.value,
        low.value,
        lag_recipe.then(merge_recipes(high.recipe, low.recipe)),
    )
