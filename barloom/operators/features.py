"""Feature table construction and reporting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from barloom.functions import indicators
from barloom.functions.completeness import COMPLETENESS_STATUSES, classify_completeness
from barloom.functions.recipe import Recipe, merge_recipes
from barloom.functions.sql import derive, double, double_array, named, quote_identifiers
from barloom.operators.averages import EMA_STATE_COLUMNS, with_averages
from barloom.operators.chunks import apply_recipe
from barloom.operators.macro import quoted_series, with_macro_closes
from barloom.operators.quality import require_columns
from barloom.schema import PRICES
from barloom.settings import MACRO_SERIES, FeatureSettings


def feature_names(settings: FeatureSettings = FeatureSettings()) -> list[str]:
    """Return the feature column names in table order (215 with the default settings)."""
    return list(indicators.all_features(settings).outputs)


def add_features(
    bars: DataFrame, settings: FeatureSettings = FeatureSettings(), staged: bool = False
) -> DataFrame:
    """Add all features and drop bars where any is undefined. Dropped bars still contribute to later bars' features.

    Correlations are added for each of the ``MACRO_SERIES`` that already has a ``<series>_close`` column in ``bars``.
    See ``apply_recipe`` for ``staged``.
    """
    available_series = [
        name for name in MACRO_SERIES if f"{name}_close" in bars.columns
    ]
    return _compute_complete_features(
        with_averages(normalize_bars(bars), settings),
        available_series,
        settings,
        bars,
        staged,
    )


def add_macro_features(
    bars: DataFrame,
    quotes: DataFrame,
    series: Sequence[str] = MACRO_SERIES,
    settings: FeatureSettings = FeatureSettings(),
    staged: bool = False,
) -> DataFrame:
    """Extend ``add_features`` with each macro series' close, price correlation and change in correlation.

    Rows missing any of these are also dropped, except that a series with no closes at all yields all-null columns.
    """
    available_series = quoted_series(quotes, series)
    prepared = with_macro_closes(
        with_averages(normalize_bars(bars), settings),
        quotes,
        available_series,
        outline=bars,
    )
    null_columns = dict.fromkeys(
        macro_names([name for name in series if name not in available_series]),
        "double(NULL)",
    )
    padded = derive(
        _compute_complete_features(prepared, available_series, settings, bars, staged),
        null_columns,
    )
    return padded.selectExpr(
        *quote_identifiers(
            [*bars.columns, *feature_names(settings), *macro_names(series)]
        )
    )


def macro_names(series: Sequence[str] = MACRO_SERIES) -> list[str]:
    """Return the names of the columns that ``add_macro_features`` adds for these series."""
    return [f"{name}_close" for name in series] + [
        f"{name}_{suffix}" for name in series for suffix in ("cor", "cor_diff")
    ]


def normalize_bars(bars: DataFrame) -> DataFrame:
    """Check for the required columns, cast prices to double and replace NaN prices with null."""
    return derive(
        require_columns(bars),
        {price: f"nanvl(CAST({price} AS DOUBLE), NULL)" for price in PRICES},
    )


def complete_rows(
    bars: DataFrame,
    recipe: Recipe,
    settings: FeatureSettings,
    outline: DataFrame | None = None,
    staged: bool = False,
) -> DataFrame:
    """Apply the recipe to all bars, then keep those that pass the feature table's completeness check."""
    classified = apply_recipe(
        bars, merge_recipes(recipe, classify_completeness(settings)), outline, staged
    )
    return classified.filter("verdict = 'kept'").drop("verdict", *EMA_STATE_COLUMNS)


def packed(
    df: DataFrame, columns: Sequence[str], output_column: str = "features"
) -> DataFrame:
    """Replace ``columns`` with a single array of doubles at the position of the first one."""
    array_expr = f"{double_array(columns)} AS {output_column}"
    dropped_columns = set(columns[1:])
    return df.selectExpr(
        *(
            array_expr if name == columns[0] else f"`{name}`"
            for name in df.columns
            if name not in dropped_columns
        )
    )


def summarise_completeness(
    bars: DataFrame, settings: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Count, per symbol, the bars kept in the feature table and the bars dropped for each reason."""
    status_counts = {
        status: f"count_if(verdict = '{status}')" for status in COMPLETENESS_STATUSES
    }
    classified = apply_recipe(normalize_bars(bars), classify_completeness(settings))
    return classified.groupBy("symbol").agg(
        *named(bar_count="count(*)", **status_counts)
    )


def regime_thresholds(
    bars: DataFrame, settings: FeatureSettings = FeatureSettings(), accuracy: int = 2000
) -> DataFrame:
    """Estimate each symbol's full-history volatility and trend regime quantiles, with rank error 1 / ``accuracy``."""
    recipe = indicators.regime_measures(settings.regime_window).derive(
        {"vol": "_vol", "trend": "_trend"}
    )
    quantiles = ", ".join(map(double, settings.regime_quantiles))
    thresholds = {
        f"{measure}_{bound}": f"percentile_approx({measure}, array({quantiles}), {accuracy})[{index}]"
        for measure in recipe.outputs
        for index, bound in enumerate(("low", "high"))
    }
    return (
        apply_recipe(bars, recipe)
        .filter("vol IS NOT NULL")
        .groupBy("symbol")
        .agg(*named(measured="count(*)", **thresholds))
    )


def _compute_complete_features(
    bars: DataFrame,
    macro_series: Sequence[str],
    settings: FeatureSettings,
    outline: DataFrame,
    staged: bool,
) -> DataFrame:
    correlations = indicators.macro_correlations(
        macro_series, settings.correlation_window
    )
    features_df = complete_rows(
        bars,
        merge_recipes(indicators.all_features(settings), correlations),
        settings,
        outline,
        staged,
    )
    return (
        features_df.dropna(subset=macro_names(macro_series))
        if macro_series
        else features_df
    )
