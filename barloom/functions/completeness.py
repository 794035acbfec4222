"""Completeness checks that determine which bars appear in the feature table and why the others are excluded.

The checks use only the bars, so labels and folds can apply them without computing any features.
"""

from __future__ import annotations

from barloom.functions.indicators import RETURNS, VOLUME
from barloom.functions.recipe import Recipe, series_window, lag_expr, merge_recipes
from barloom.functions.rolling import RollingExpression
from barloom.functions.sql import CUMULATIVE_FRAME
from barloom.settings import FeatureSettings

# In order of precedence.
COMPLETENESS_STATUSES = ("warm_up", "bad_input", "flat", "unchanging", "kept")


def classify_completeness(settings: FeatureSettings) -> Recipe:
    """Add a ``verdict`` column containing one of ``COMPLETENESS_STATUSES``.

    The status is ``kept`` if and only if ``indicators.all_features`` produces no nulls for the row.
    """
    if min(settings.rolling_windows) < 4 or min(settings.volatility_windows) < 2:
        raise ValueError(
            "no row can be complete: kurtosis needs windows of 4 bars and a deviation windows of 2"
        )
    valid_inputs = _has_valid_inputs(settings)
    zero_variance = _has_zero_variance(min(settings.rolling_windows))
    status = f"""CASE
        WHEN _row <= {valid_inputs.recipe.before} THEN 'warm_up'
        WHEN NOT ({valid_inputs.value}) THEN 'bad_input'
        WHEN high = low THEN 'flat'
        WHEN {zero_variance.value} THEN 'unchanging'
        ELSE 'kept' END"""
    numbered = merge_recipes(
        RETURNS, VOLUME, Recipe().window({"_row": f"row_number() {series_window()}"})
    )
    return numbered.then(
        merge_recipes(valid_inputs.recipe, zero_variance.recipe)
    ).derive({"verdict": status})


def _has_valid_inputs(settings: FeatureSettings) -> RollingExpression:
    """Check that every price and volume used by a feature is non-null, and positive where it is used in a ratio."""
    volume_window = max(settings.rolling_windows)
    close_window = max(volume_window, *settings.volatility_windows) + 1
    # Map each condition to the number of consecutive bars that must satisfy it.
    required_bars = {
        "close > 0": close_window,
        "high > 0 AND low > 0": settings.atr_window,
        "isnotnull(high + low)": max(settings.swing_window, settings.channel_window)
        + 1,
        "isnotnull(volume)": volume_window,
        "isnotnull(open)": 1,
    }
    last_invalid = {
        f"_break{i}": f"max(IF({condition}, 0, _row)) {series_window(CUMULATIVE_FRAME)}"
        for i, condition in enumerate(required_bars)
    }
    checks = [
        f"_row - {column} >= {length}"
        for column, length in zip(last_invalid, required_bars.values())
    ]

    # Horizons and lags beyond those windows each read a single bar, so check those bars individually.
    close_offsets = sorted(
        {*settings.horizons, *settings.lags, *(lag + 1 for lag in settings.lags)}
    )
    close_lags = [
        ("close", offset) for offset in close_offsets if offset >= close_window
    ]
    volume_lags = [("_volume", lag) for lag in settings.lags if lag >= volume_window]
    checks += [f"({lag_expr(*close_lag)} > 0) IS TRUE" for close_lag in close_lags]
    checks += [f"isnotnull({lag_expr(*volume_lag)})" for volume_lag in volume_lags]

    recipe = Recipe().window(last_invalid, before=max(required_bars.values()) - 1)
    return RollingExpression(
        " AND ".join(checks),
        merge_recipes(recipe, Recipe().recall(close_lags + volume_lags)),
    )


def _has_zero_variance(length: int) -> RollingExpression:
    """Check whether returns or volumes are constant over the window, which makes their z-score undefined."""
    columns = ("_return", "_volume")
    offsets = range(1, length)
    checks = [
        " AND ".join(f"{column} = {lag_expr(column, offset)}" for offset in offsets)
        for column in columns
    ]
    lag_recipe = Recipe().recall(
        (column, offset) for column in columns for offset in offsets
    )
    return RollingExpression(" OR ".join(f"({check})" for check in checks), lag_recipe)
