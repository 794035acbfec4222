"""Backtests of rule-based indicator signals, used as baselines for the models."""

from __future__ import annotations

from pyspark.sql import DataFrame

from barloom.functions import clock, indicators, scores
from barloom.functions.labels import forward_return
from barloom.functions.recipe import Recipe, lag_expr, merge_recipes
from barloom.functions.sql import derive, double, named
from barloom.operators.averages import with_averages
from barloom.operators.chunks import apply_recipe
from barloom.operators.curves import equity_curve
from barloom.schema import BAR_KEY
from barloom.settings import ResearchSettings
from barloom.sources.scratch import materialize

# SQL expression for each rule's position on a bar.
RULES = {
    "trend": "trend_dir",
    "gap": "bull_fvg - bear_fvg",
    "strong_breakout": "strong_break_up - strong_break_down",
}


def breakout_backtest(bars: DataFrame, settings: ResearchSettings) -> DataFrame:
    """Backtest holding each channel breakout over the label horizon and return per-symbol metrics net of costs."""
    recipe = merge_recipes(
        indicators.price_channel(settings.features.channel_window),
        forward_return(settings.labels.horizon),
    )
    positions = apply_recipe(bars, recipe).selectExpr(
        *BAR_KEY,
        "breakout_up - breakout_down AS position",
        "coalesce(future_return, 0D) AS future_return",
    )
    curves = equity_curve(
        materialize(positions, "positions"),
        ["symbol"],
        double(settings.evaluation.cost),
    )
    return curves.groupBy("symbol").agg(
        *named(
            bar_count="count(*)",
            turnover=scores.TURNOVER,
            sharpe=scores.sharpe(settings.evaluation.periods_per_year),
            max_drawdown=scores.MAX_DRAWDOWN,
            winrate=scores.WINRATE,
        )
    )


def backtest_rules(bars: DataFrame, settings: ResearchSettings) -> DataFrame:
    """Backtest ``RULES`` net of costs, aggregated by symbol, rule and UTC year. Positions carry over between years."""
    feature_settings = settings.features
    signals = merge_recipes(
        indicators.trend(),
        indicators.fair_value_gaps(),
        indicators.breakouts(feature_settings),
    )
    positions = signals.derive(
        {f"_{rule}": position for rule, position in RULES.items()}
    )
    position_structs = [
        f"struct('{rule}' rule, _{rule} position, {lag_expr(f'_{rule}', 1)} _previous)"
        for rule in RULES
    ]
    lagged_positions = Recipe().recall([(f"_{rule}", 1) for rule in RULES], absent="0")
    lags_and_returns = merge_recipes(
        lagged_positions, forward_return(settings.labels.horizon)
    )
    recipe = positions.then(lags_and_returns).derive(
        {"held": f"array({', '.join(position_structs)})"}
    )

    rule_positions = apply_recipe(
        with_averages(bars, feature_settings), recipe, outline=bars
    ).selectExpr(
        "symbol",
        f"year({clock.utc_date('timestamp')}) AS year",
        "future_return",
        "inline(held)",
    )
    net_return_expr = scores.net_return(
        "position",
        "_previous",
        "coalesce(future_return, 0D)",
        double(settings.evaluation.cost),
    )
    by_year = derive(
        rule_positions, traded="abs(position - _previous)", net_return=net_return_expr
    ).groupBy("symbol", "rule", "year")
    return by_year.agg(
        *named(
            bar_count="count(*)",
            active="count_if(position <> 0)",
            turnover=scores.TURNOVER,
            net_sum="sum(net_return)",
            sharpe=scores.sharpe(settings.evaluation.periods_per_year),
            winrate=scores.WINRATE,
        )
    )
