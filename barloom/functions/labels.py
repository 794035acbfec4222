"""Forward returns, direction labels and the context rules that set sample weights."""

from __future__ import annotations

from collections.abc import Collection, Iterable

from barloom.functions.recipe import Recipe, series_window, merge_recipes
from barloom.functions.sql import double, ratio
from barloom.settings import LabelSettings

# Columns derived from future prices. Never use them as model inputs, as that would leak the target.
OUTCOME_COLUMNS = (
    "known_at",
    "future_return",
    "future_log_return",
    "label",
    "filtered_label",
    "sample_weight",
)


def forward_return(horizon: int) -> Recipe:
    """Compute the return over the next ``horizon`` rows and the timestamp at which it becomes known.

    The return is null unless both closes are positive.
    """
    lead_columns = {
        "known_at": f"lead(timestamp, {horizon}) {series_window()}",
        "_future_close": f"lead(close, {horizon}) {series_window()}",
    }
    price_ratio = ratio("_future_close", "close")
    returns = {
        "future_return": f"{price_ratio} - 1D",
        "future_log_return": f"ln({price_ratio})",
    }
    return Recipe().window(lead_columns, after=horizon).derive(returns)


def forward_returns(horizons: Iterable[int]) -> Recipe:
    """Add a ``future_return_<horizon>`` column for each horizon."""
    return merge_recipes(
        *(
            Recipe()
            .window(
                {f"_close_ahead{horizon}": f"lead(close, {horizon}) {series_window()}"},
                after=horizon,
            )
            .derive(
                {
                    f"future_return_{horizon}": f"{ratio(f'_close_ahead{horizon}', 'close')} - 1D"
                }
            )
            for horizon in horizons
        )
    )


def direction(future_return: str, threshold: float) -> str:
    """Label a return as 1 if it is above ``threshold``, -1 if it is below ``-threshold``, and 0 otherwise."""
    return f"IF({future_return} > {double(threshold)}, 1, IF({future_return} < -{double(threshold)}, -1, 0))"


def label_rules(settings: LabelSettings, available_columns: Collection[str]) -> Recipe:
    """Extend ``forward_return`` with ``label`` and ``sample_weight``, using each context rule whose columns exist."""
    context_columns = set(available_columns) if settings.use_context else set()
    recipe = forward_return(settings.horizon)
    label = filtered = direction("future_return", settings.threshold)

    factors = ["1D"]
    for up_column, down_column, boost in (
        ("bull_fvg", "bear_fvg", settings.gap_boost),
        ("breakout_up", "breakout_down", settings.breakout_boost),
    ):
        if {up_column, down_column} <= context_columns:
            is_confirmed = f"({up_column} = 1 AND future_return > 0) OR ({down_column} = 1 AND future_return < 0)"
            factors.append(f"IF({is_confirmed}, {double(boost)}, 1D)")

    if "trend_dir" in context_columns:
        window = series_window(f"ROWS {settings.trend_window - 1} PRECEDING")
        strength = f"IF(count(trend_dir) {window} >= {settings.trend_min_bars}, avg(trend_dir) {window}, NULL)"
        recipe = merge_recipes(
            recipe,
            Recipe().window(
                {"trend_strength": strength}, before=settings.trend_window - 1
            ),
        )
        matches_trend = (
            f"{label} * trend_strength >= {double(settings.trend_min_strength)}"
        )
        recipe = recipe.derive({"filtered_label": f"IF({matches_trend}, {label}, 0)"})
        filtered = "filtered_label"

    if settings.use_context and settings.macro_column:
        if settings.macro_column not in context_columns:
            raise ValueError(f"the macro rule needs the column {settings.macro_column}")
        below_corr_limit = (
            f"`{settings.macro_column}` < {double(settings.macro_correlation_limit)}"
        )
        factors.append(
            f"IF({filtered} = 0 OR {below_corr_limit}, 1D, {double(settings.macro_factor)})"
        )

    return recipe.derive(
        {
            "label": filtered if settings.trend_filter else label,
            "sample_weight": " * ".join(factors),
        }
    )
