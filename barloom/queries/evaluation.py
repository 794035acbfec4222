"""Evaluation and backtest queries for logged predictions and rule-based strategies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barloom.functions import indicators
from barloom.functions.labels import forward_return
from barloom.functions.recipe import merge_recipes
from barloom.operators import backtest, evaluation, spells
from barloom.operators.chunks import apply_recipe
from barloom.plans.evaluation import evaluate
from barloom.schema import BAR_KEY
from barloom.settings import ResearchSettings
from barloom.sources.scratch import new_scratch_path
from barloom.sources.tables import read_table, read_tables

SETTINGS = ResearchSettings()
COST_LEVELS_BPS = (0, 1, 2, 5, 10)


def evaluate_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full evaluation job, which writes fold metrics and curves, and return each run's summary."""
    predictions, bars = read_tables(spark, data_dir, "predictions", "bars")
    return evaluate(
        predictions, evaluation.bar_returns(bars), new_scratch_path(spark, "evaluation")
    ).summary


def fold_equity_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net returns, equity and drawdown for each fold."""
    return evaluation.fold_curves(_load_positions(spark, data_dir))


def fold_class_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 for each class in each fold."""
    return evaluation.class_scores(read_table(spark, data_dir, "predictions"))


def fold_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return classification scores and trading results for each fold."""
    return evaluation.fold_report(_load_positions(spark, data_dir))


def stitched_equity_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each run's test folds into one out-of-sample equity curve."""
    return evaluation.stitched_curves(_load_positions(spark, data_dir))


def top_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's top two folds by macro F1."""
    return evaluation.select_best_folds(
        read_table(spark, data_dir, "predictions"), SETTINGS.evaluation.top_folds
    )


def top_folds_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's equity curve using only its top two folds."""
    predictions, bars = read_tables(spark, data_dir, "predictions", "bars")
    best = evaluation.filter_to_best_folds(predictions, SETTINGS.evaluation.top_folds)
    return evaluation.stitched_curves(
        evaluation.predictions_to_positions(best, evaluation.bar_returns(bars))
    ).drop("drawdown")


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each instrument's best model and strategy, with its margin over the runner-up."""
    return evaluation.leaderboard(
        evaluation.summarise_runs(fold_report(spark, data_dir))
    )


def breakout_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the channel breakout strategy on each instrument, net of costs."""
    return backtest.breakout_backtest(read_table(spark, data_dir, "bars"), SETTINGS)


def rule_strategy_backtests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the trend, gap and strong-breakout rules and compare them by year."""
    return backtest.backtest_rules(read_table(spark, data_dir, "bars"), SETTINGS)


def cost_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each run at increasing transaction cost levels."""
    return evaluation.cost_sensitivity(
        _load_positions(spark, data_dir), COST_LEVELS_BPS
    )


def model_vote_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a majority-vote ensemble of each instrument's models, net of costs."""
    predictions, bars = read_tables(spark, data_dir, "predictions", "bars")
    return evaluation.majority_vote_results(predictions, evaluation.bar_returns(bars))


def yearly_model_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's compounded return, win rate and risk metrics by year."""
    return evaluation.yearly_results(_load_positions(spark, data_dir))


def portfolio_daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily returns of an equal-weighted portfolio of instruments for each model and strategy."""
    return evaluation.portfolio_returns(_load_positions(spark, data_dir))


def returns_by_session_and_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each model's accuracy and returns by trading session and volatility regime."""
    predictions, bars = read_tables(spark, data_dir, "predictions", "bars")
    recipe = merge_recipes(
        indicators.regimes(SETTINGS.features), forward_return(SETTINGS.labels.horizon)
    )
    returns_with_regime = apply_recipe(bars, recipe).select(
        *BAR_KEY, "future_return", "vol_regime"
    )
    return evaluation.session_regime_results(
        evaluation.predictions_to_positions(predictions, returns_with_regime)
    )


def drawdown_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drawdown episodes in each run's equity curve."""
    return spells.find_drawdown_episodes(stitched_equity_curves(spark, data_dir))


def trade_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each run's positions into trades, with their duration and net return."""
    return spells.extract_trades(
        _load_positions(spark, data_dir), SETTINGS.evaluation.cost
    )


def _load_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    predictions, bars = read_tables(spark, data_dir, "predictions", "bars")
    return evaluation.predictions_to_positions(
        predictions, evaluation.bar_returns(bars)
    )
