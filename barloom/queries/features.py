"""Feature queries: individual indicator groups computed per bar, and the full feature tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from barloom.functions import clock, indicators
from barloom.functions.recipe import Recipe, merge_recipes
from barloom.functions.sql import quote_identifiers
from barloom.operators import features
from barloom.operators.averages import with_averages
from barloom.operators.chunks import apply_recipe
from barloom.operators.macro import with_macro_closes
from barloom.operators.partitioning import join_per_series
from barloom.operators.quality import summarise_stored_bars
from barloom.plans import feature_tables
from barloom.schema import BAR_KEY
from barloom.settings import MACRO_SERIES, FeatureSettings
from barloom.sources.scratch import new_scratch_path
from barloom.sources.tables import read_table, read_tables, table_path

SETTINGS = FeatureSettings()


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all 215 features for each bar, dropping incomplete rows."""
    # Read without an explicit schema, which would fill missing columns with nulls and hide them from validation.
    bars = spark.read.parquet(table_path(data_dir, "bars"))
    return with_feature_array(
        feature_tables.build_features(bars, new_scratch_path(spark, "features"))
    )


def build_macro_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table with the four macro series and their correlations with the price."""
    bars, quotes = read_tables(spark, data_dir, "bars", "macro_quotes")
    return with_feature_array(
        feature_tables.build_macro_features(
            bars, quotes, new_scratch_path(spark, "features")
        )
    )


def extend_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a nightly incremental load and return the feature rows appended for each series' last UTC day."""
    bars = read_table(spark, data_dir, "bars")
    bars_with_summary = join_per_series(bars, summarise_stored_bars(bars), "left")
    on_last_day = f"{clock.utc_date('timestamp')} = {clock.utc_date('last_timestamp')}"
    table = feature_tables.growing_features(spark, new_scratch_path(spark, "features"))
    table.extend(bars_with_summary.filter(f"NOT {on_last_day}"))
    return with_feature_array(
        table.output.added_in(table.extend(bars_with_summary.filter(on_last_day)))
    )


def horizon_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute simple and log returns over one bar and five horizons."""
    return _compute_bar_features(
        spark, data_dir, indicators.horizon_returns(SETTINGS.horizons)
    )


def candle_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candle's range, body, wicks and their ratios."""
    return _compute_bar_features(spark, data_dir, indicators.candle_shape())


def rolling_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling mean, standard deviation, minimum and maximum of the close."""
    return _compute_bar_features(
        spark, data_dir, _combine_window_recipes(indicators.price_stats)
    )


def rolling_return_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling mean, standard deviation and z-score of one-bar returns."""
    return _compute_bar_features(
        spark, data_dir, _combine_window_recipes(indicators.return_stats)
    )


def rolling_return_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling skewness and excess kurtosis of one-bar returns."""
    return _compute_bar_features(
        spark, data_dir, _combine_window_recipes(indicators.return_shape)
    )


def rolling_volume_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling mean, standard deviation and z-score of volume."""
    return _compute_bar_features(
        spark, data_dir, _combine_window_recipes(indicators.volume_stats)
    )


def volatility_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute realised volatility, average true range (ATR) and Parkinson volatility."""
    return _compute_bar_features(spark, data_dir, indicators.volatility(SETTINGS))


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 30 lags of return, log return and volume for each bar as three array columns."""
    lagged = _compute_bar_features(spark, data_dir, indicators.lagged(SETTINGS.lags))
    for name in ("return", "log_return", "volume"):
        lagged = features.packed(
            lagged, [f"{name}_lag_{lag}" for lag in SETTINGS.lags], f"{name}_lags"
        )
    return lagged


def calendar_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive UTC calendar fields and trading-session flags."""
    return _compute_bar_features(spark, data_dir, indicators.calendar_features())


def market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify volatility and trend as low, normal or high relative to their rolling quantiles."""
    return _compute_bar_features(spark, data_dir, indicators.regimes(SETTINGS))


def ema_macd_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages (EMAs) of the close, MACD lines and trend direction."""
    closes = read_table(spark, data_dir, "bars").select(*BAR_KEY, "close")
    return _compute_outputs(with_averages(closes, SETTINGS), indicators.trend())


def gaps_and_swings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag fair-value gaps and compare the close with the recent swing high and low."""
    return _compute_bar_features(
        spark,
        data_dir,
        merge_recipes(
            indicators.fair_value_gaps(), indicators.swings(SETTINGS.swing_window)
        ),
    )


def channel_breakouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag Donchian channel breakouts, marking those with elevated volatility as strong."""
    return _compute_bar_features(spark, data_dir, indicators.breakouts(SETTINGS))


def align_macro_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each bar's close to the latest known close of each of the four macro series."""
    bars, quotes = read_tables(spark, data_dir, "bars", "macro_quotes")
    return with_macro_closes(bars.select(*BAR_KEY, "close"), quotes)


def macro_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling correlation of the close with each macro series, and its first difference."""
    recipe = indicators.macro_correlations(MACRO_SERIES, SETTINGS.correlation_window)
    return _compute_outputs(
        align_macro_closes(spark, data_dir),
        recipe,
        outline=read_table(spark, data_dir, "bars"),
    )


def incomplete_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bars dropped from the feature table by series and reason."""
    return features.summarise_completeness(read_table(spark, data_dir, "bars"))


def approx_regime_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each instrument's long-run low and high thresholds for volatility and trend."""
    return features.regime_thresholds(read_table(spark, data_dir, "bars"))


def with_feature_array(table: DataFrame) -> DataFrame:
    """Pack the 215 feature columns into the ``features`` array column used in query results."""
    return features.packed(table, features.feature_names(SETTINGS))


def _combine_window_recipes(build_recipe: Callable[[int], Recipe]) -> Recipe:
    return merge_recipes(*map(build_recipe, SETTINGS.rolling_windows))


def _compute_bar_features(
    spark: SparkSession, data_dir: str, recipe: Recipe
) -> DataFrame:
    return _compute_outputs(read_table(spark, data_dir, "bars"), recipe)


def _compute_outputs(
    rows: DataFrame, recipe: Recipe, outline: DataFrame | None = None
) -> DataFrame:
    return apply_recipe(rows, recipe, outline).selectExpr(
        *BAR_KEY, *quote_identifiers(recipe.outputs)
    )
