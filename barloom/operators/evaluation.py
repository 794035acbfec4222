"""Evaluation of out-of-sample predictions: classification metrics and trading performance net of costs.

A run is one combination of model, strategy and symbol. Its folds are its test periods.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, product

from barloom.functions import clock, scores
from barloom.functions.labels import forward_return
from barloom.functions.sql import derive, double, named, over
from barloom.operators.chunks import apply_recipe
from barloom.operators.curves import equity_curve
from barloom.operators.partitioning import join_per_series
from barloom.schema import BAR_KEY, RUN_KEY
from barloom.settings import EvaluationSettings, LabelSettings
from barloom.sources.scratch import materialize

RUN_FOLD_KEY = (*RUN_KEY, "fold")
CURVE_COLUMNS = (
    *RUN_KEY,
    "timestamp",
    "fold",
    "position",
    "future_return",
    "net_return",
    "equity",
    "drawdown",
)

# Round scores to this many decimals before ranking, so that floating-point summation order cannot break a tie.
RANKING_DECIMALS = 12


def bar_returns(bars: DataFrame, horizon: int = LabelSettings.horizon) -> DataFrame:
    """Compute each bar's ``future_return`` over the horizon."""
    return apply_recipe(bars, forward_return(horizon)).select(*BAR_KEY, "future_return")


def predictions_to_positions(predictions: DataFrame, returns: DataFrame) -> DataFrame:
    """Use each prediction as a ``position`` and join its bar's columns; a missing ``future_return`` defaults to 0.

    The result is materialized because an equity curve reads it twice: for bucket aggregates and for per-row values.
    """
    joined = predictions.join(returns, list(BAR_KEY), "left")
    return materialize(
        derive(joined, position="y_pred", future_return="coalesce(future_return, 0D)"),
        "positions",
    )


def fold_curves(
    positions: DataFrame, settings: EvaluationSettings = EvaluationSettings()
) -> DataFrame:
    """Compute equity curves that reset at the start of each fold."""
    return equity_curve(positions, RUN_FOLD_KEY, double(settings.cost)).select(
        *CURVE_COLUMNS
    )


def stitched_curves(
    positions: DataFrame, settings: EvaluationSettings = EvaluationSettings()
) -> DataFrame:
    """Compute one equity curve per run, carrying position, equity and peak across folds."""
    return equity_curve(positions, RUN_KEY, double(settings.cost)).select(
        *CURVE_COLUMNS
    )


def class_scores(predictions: DataFrame) -> DataFrame:
    """Compute counts, precision, recall and F1 for each label present in a fold."""
    class_metrics = [
        {"label": str(label), **scores.class_scores(label)} for label in scores.LABELS
    ]
    structs = [
        f"struct({', '.join(f'{expr} AS {name}' for name, expr in metrics.items())})"
        for metrics in class_metrics
    ]
    fold_metrics = predictions.groupBy(*RUN_FOLD_KEY).agg(
        *named(_classes=f"array({', '.join(structs)})")
    )
    return fold_metrics.selectExpr(*RUN_FOLD_KEY, "inline(_classes)").filter(
        "actual + predicted > 0"
    )


def classification_scores(
    predictions: DataFrame, keys: Sequence[str] = RUN_FOLD_KEY
) -> DataFrame:
    """Compute the sample count, accuracy and macro F1 for each group of predictions."""
    metrics = named(
        samples="count(*)",
        accuracy=scores.ACCURACY,
        f1_macro=scores.macro_average("f1"),
    )
    return predictions.groupBy(*keys).agg(*metrics)


def fold_report(
    positions: DataFrame, settings: EvaluationSettings = EvaluationSettings()
) -> DataFrame:
    """Compute classification and trading metrics for each fold."""
    by_fold = equity_curve(positions, RUN_FOLD_KEY, double(settings.cost)).groupBy(
        *RUN_FOLD_KEY
    )
    return by_fold.agg(
        *named(
            samples="count(*)",
            accuracy=scores.ACCURACY,
            **{
                f"{metric}_macro": scores.macro_average(metric)
                for metric in ("precision", "recall", "f1")
            },
            sharpe=scores.sharpe(settings.periods_per_year),
            max_drawdown=scores.MAX_DRAWDOWN,
            winrate=scores.WINRATE,
        )
    )


def summarise_runs(report: DataFrame) -> DataFrame:
    """Aggregate a ``fold_report`` by run, weighting folds equally. A lower ``stability_score`` is more stable."""
    summary_stats = {
        f"{column.removesuffix('_macro')}_{suffix}": f"{function}({column})"
        for column in (
            "accuracy",
            "precision_macro",
            "recall_macro",
            "f1_macro",
            "sharpe",
        )
        for suffix, function in (("mean", "avg"), ("std", "stddev_samp"))
    }
    return report.groupBy(*RUN_KEY).agg(
        *named(
            folds="int(count(*))",
            **summary_stats,
            max_drawdown_mean="avg(max_drawdown)",
            winrate_mean="avg(winrate)",
            stability_score="coalesce(stddev_samp(f1_macro), 0D)",
        )
    )


def select_best_folds(predictions: DataFrame, top_n: int) -> DataFrame:
    """Return each run's ``top_n`` folds by macro F1, or none if ``top_n`` is below 2. Introduces look-ahead bias."""
    order_by = f"round(f1_macro, {RANKING_DECIMALS}) DESC, fold"
    ranked = derive(
        classification_scores(predictions),
        place=f"row_number() {over(RUN_KEY, order_by)}",
    )
    return ranked.filter(f"place <= {top_n if top_n > 1 else 0}").select(
        *RUN_KEY, "place", "fold", "f1_macro"
    )


def filter_to_best_folds(predictions: DataFrame, top_n: int) -> DataFrame:
    """Filter each run's predictions to the folds returned by ``select_best_folds``."""
    return join_per_series(
        predictions, select_best_folds(predictions, top_n), "left_semi", RUN_FOLD_KEY
    )


def leaderboard(summary: DataFrame) -> DataFrame:
    """Return each symbol's best run by mean F1 and its lead over the runner-up, given ``summarise_runs`` output."""
    rank_window = over(
        ["symbol"], f"round(f1_mean, {RANKING_DECIMALS}) DESC, model, strategy"
    )
    ranked = derive(
        summary,
        _place=f"row_number() {rank_window}",
        f1_lead=f"f1_mean - lead(f1_mean) {rank_window}",
        candidates=f"int(count(*) {over(['symbol'])})",
    )
    return ranked.filter("_place = 1").select(
        *RUN_KEY,
        "candidates",
        "f1_mean",
        "f1_lead",
        "stability_score",
        "sharpe_mean",
        "max_drawdown_mean",
    )


def cost_sensitivity(
    positions: DataFrame,
    costs_bps: Sequence[int],
    settings: EvaluationSettings = EvaluationSettings(),
) -> DataFrame:
    """Evaluate each run's stitched equity curve at each transaction cost in ``costs_bps``."""
    keys = [*RUN_KEY, "cost_bps"]
    cost_levels_expr = f"explode(array({', '.join(map(str, costs_bps))})) AS cost_bps"
    curves = equity_curve(
        positions.selectExpr("*", cost_levels_expr), keys, "(cost_bps / 10000D)"
    )
    return curves.groupBy(*keys).agg(
        *named(
            turnover=scores.TURNOVER,
            net_sum="sum(net_return)",
            sharpe=scores.sharpe(settings.periods_per_year),
            final_equity="max_by(equity, timestamp)",
            max_drawdown=scores.MAX_DRAWDOWN,
        )
    )


def majority_vote_results(
    predictions: DataFrame,
    returns: DataFrame,
    settings: EvaluationSettings = EvaluationSettings(),
) -> DataFrame:
    """Backtest a majority-vote ensemble of the models for each symbol and strategy, staying flat on a tie.

    Unlike ``select_best_folds``, this has no look-ahead bias. ``unanimous`` is the share of bars where all models agree.
    """
    keys = ["symbol", "strategy"]
    vote_aggregations = named(
        y_pred="int(signum(sum(y_pred)))", _unanimous="min(y_pred) = max(y_pred)"
    )
    votes = predictions.groupBy(*keys, "timestamp").agg(*vote_aggregations)
    curves = equity_curve(
        predictions_to_positions(votes, returns), keys, double(settings.cost)
    )
    return curves.groupBy(*keys).agg(
        *named(
            samples="count(*)",
            unanimous="count_if(_unanimous) / count(*)",
            turnover=scores.TURNOVER,
            net_sum="sum(net_return)",
            sharpe=scores.sharpe(settings.periods_per_year),
            max_drawdown=scores.MAX_DRAWDOWN,
            winrate=scores.WINRATE,
        )
    )


def yearly_results(
    positions: DataFrame, settings: EvaluationSettings = EvaluationSettings()
) -> DataFrame:
    """Summarise each run's stitched curve by UTC year: compounded net ``annual_return``, Sharpe ratio and win rate.

    ``max_drawdown`` is measured from the running peak of the full curve, which may fall in an earlier year.
    """
    curves = equity_curve(positions, RUN_KEY, double(settings.cost))
    by_year = curves.groupBy(
        *RUN_KEY, *named(year=f"year({clock.utc_date('timestamp')})")
    )
    annual_return = (product(col("net_return") + 1) - 1).alias("annual_return")
    risk_metrics = named(
        sharpe=scores.sharpe(settings.periods_per_year),
        max_drawdown=scores.MAX_DRAWDOWN,
    )
    return by_year.agg(
        *named(samples="count(*)", winrate=scores.WINRATE), annual_return, *risk_metrics
    )


def portfolio_returns(
    positions: DataFrame, settings: EvaluationSettings = EvaluationSettings()
) -> DataFrame:
    """Compute net portfolio returns by model, strategy and UTC day, equally weighted across that day's ``symbols``.

    ``equity`` and ``drawdown`` cover only days with predictions; the initial capital of 1 does not count as a peak.
    """
    keys = ["model", "strategy"]
    curves = equity_curve(positions, RUN_KEY, double(settings.cost))
    by_symbol = curves.groupBy(*RUN_KEY, *named(day=clock.utc_date("timestamp")))
    by_symbol = by_symbol.agg((product(col("net_return") + 1) - 1).alias("_return"))
    daily_returns = by_symbol.groupBy(*keys, "day").agg(
        *named(symbols="count(*)", daily_return="avg(_return)")
    )
    cumulative_window = Window.partitionBy(keys).orderBy("day")
    compounded = daily_returns.withColumn(
        "equity", product(col("daily_return") + 1).over(cumulative_window)
    )
    return derive(
        compounded, drawdown=f"try_divide(equity, max(equity) {over(keys, 'day')}) - 1"
    )


def session_regime_results(
    positions: DataFrame, settings: EvaluationSettings = EvaluationSettings()
) -> DataFrame:
    """Aggregate metrics across symbols by model, strategy, trading session and the positions' ``vol_regime`` column.

    A row in two overlapping sessions counts in both. Rows with a null regime are dropped after costs are applied.
    """
    session_exprs = ", ".join(
        f"IF({clock.in_session('timestamp', name)}, '{name}', NULL)"
        for name in clock.SESSION_HOURS
    )
    curves = equity_curve(positions, RUN_KEY, double(settings.cost)).filter(
        "vol_regime IS NOT NULL"
    )
    with_sessions = curves.selectExpr(
        "*", f"explode_outer(array_compact(array({session_exprs}))) AS _session"
    )
    grouped = with_sessions.groupBy(
        "model", "strategy", *named(session="coalesce(_session, 'none')"), "vol_regime"
    )
    return grouped.agg(
        *named(
            samples="count(*)",
            accuracy=scores.ACCURACY,
            winrate=scores.WINRATE,
            net_mean="avg(net_return)",
        )
    )
