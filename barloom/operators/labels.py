"""Label generation and label distribution reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from barloom.functions import indicators
from barloom.functions.labels import (
    OUTCOME_COLUMNS,
    direction,
    forward_return,
    forward_returns,
    label_rules,
)
from barloom.functions.recipe import Recipe, merge_recipes
from barloom.functions.sql import (
    derive,
    double,
    double_array,
    named,
    over,
    quote_identifiers,
)
from barloom.operators.averages import with_averages
from barloom.operators.chunks import ROW_INDEX, apply_recipe
from barloom.operators.design import Design
from barloom.operators.features import normalize_bars, complete_rows, feature_names
from barloom.operators.quality import require_columns
from barloom.schema import BAR_KEY, OHLCV
from barloom.settings import TRAINING_LABELS, FeatureSettings, LabelSettings
from barloom.sources.scratch import materialize

TARGET_COLUMNS = (
    "future_return",
    "future_log_return",
    "label",
    "sample_weight",
    "row_idx",
)
LABEL_NAMES = {"up": 1, "neutral": 0, "down": -1}


def add_labels(
    df: DataFrame,
    settings: LabelSettings = LabelSettings(),
    signals: Recipe = Recipe(),
    outline: DataFrame | None = None,
) -> DataFrame:
    """Add labels and sample weights. Rows without a forward return are dropped but still count toward the horizon.

    Context rules read the input columns and the outputs of ``signals``, which is computed in the same pass.
    """
    available_columns = [
        *require_columns(df, (*BAR_KEY, "close")).columns,
        *signals.outputs,
    ]
    return apply_recipe(
        df, signals.then(label_rules(settings, available_columns)), outline
    ).filter("future_return IS NOT NULL")


def weight_signals(settings: FeatureSettings = FeatureSettings()) -> Recipe:
    """Return the recipe for the fair value gap and breakout flags that increase a sample's weight."""
    return merge_recipes(
        indicators.fair_value_gaps(), indicators.price_channel(settings.channel_window)
    )


def targets(
    bars: DataFrame,
    feature_settings: FeatureSettings = FeatureSettings(),
    label_settings: LabelSettings = TRAINING_LABELS,
    pending: bool = False,
) -> DataFrame:
    """Compute ``TARGET_COLUMNS`` and ``known_at`` for each row of the labelled table, without its features.

    The horizon is measured in feature table rows, so it skips incomplete bars. ``pending`` also includes each series'
    trailing rows, whose outcome is not yet known, with a null label.
    """
    prepared = normalize_bars(bars)
    signals = weight_signals(feature_settings)
    if label_settings.trend_filter or label_settings.macro_column:
        prepared = with_averages(prepared, feature_settings)
        signals = merge_recipes(signals, indicators.trend())
    # Labelling reads these rows twice, to plan and to build its chunks. Materialize them to avoid recomputing windows.
    complete_df = complete_rows(prepared, signals, feature_settings, outline=bars).drop(
        "open", "high", "low", "volume"
    )
    complete_df = materialize(complete_df, "complete-rows")
    labelled = apply_recipe(
        complete_df,
        merge_recipes(label_rules(label_settings, complete_df.columns), ROW_INDEX),
    )
    targets_df = derive(labelled, label="IF(known_at IS NULL, NULL, label)").select(
        *BAR_KEY, *TARGET_COLUMNS, "known_at"
    )
    return targets_df if pending else targets_df.filter("known_at IS NOT NULL")


def labelled_table(
    bars: DataFrame,
    targets_df: DataFrame,
    feature_settings: FeatureSettings = FeatureSettings(),
    staged: bool = False,
) -> DataFrame:
    """Return the feature rows that match ``targets_df``, the output of ``targets``, with its columns appended.

    Targets are joined before features are computed, so the wide rows are never shuffled. See ``apply_recipe`` for
    ``staged``.
    """
    narrow_df = with_averages(normalize_bars(bars), feature_settings).join(
        targets_df, list(BAR_KEY), "left"
    )
    wide_df = apply_recipe(
        narrow_df,
        indicators.all_features(feature_settings),
        bars,
        staged,
        wanted="row_idx IS NOT NULL",
    )
    return wide_df.selectExpr(
        *quote_identifiers(
            [
                *bars.columns,
                *feature_names(feature_settings),
                *targets_df.drop(*BAR_KEY).columns,
            ]
        )
    )


def input_names(settings: FeatureSettings = FeatureSettings()) -> list[str]:
    """Return the default model input columns in order: OHLCV, then the features."""
    return [*OHLCV, *feature_names(settings)]


def assemble_features(
    df: DataFrame, input_columns: Sequence[str], passthrough_columns: Sequence[str]
) -> DataFrame:
    """Select ``passthrough_columns`` and a ``features`` array of the inputs, rejecting any that leak future data."""
    forbidden_columns = {*OUTCOME_COLUMNS, "row_idx"}
    if leaking_columns := [
        name
        for name in input_columns
        if name.lower() in forbidden_columns or name.lower().startswith("future_")
    ]:
        raise ValueError(
            f"these columns may not be model inputs: {', '.join(leaking_columns)}"
        )
    return require_columns(df, input_columns).selectExpr(
        *passthrough_columns, f"{double_array(input_columns)} AS features"
    )


def build_design_matrix(
    labelled: DataFrame, input_columns: Sequence[str], extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Build the design matrix: a feature array, label and sample weight for each labelled row.

    The metadata of the ``features`` column lists the input columns in order.
    """
    assembled = assemble_features(
        labelled,
        input_columns,
        [*BAR_KEY, "row_idx", "label", "sample_weight", *extra_columns],
    )
    with_metadata = assembled.withMetadata("features", {"inputs": list(input_columns)})
    return with_metadata.select(
        *BAR_KEY, "row_idx", "features", "label", "sample_weight", *extra_columns
    )


def build_design_from_bars(
    bars: DataFrame,
    targets_df: DataFrame,
    feature_settings: FeatureSettings = FeatureSettings(),
    staged: bool = False,
) -> Design:
    """Return a ``Design`` that lazily builds the design matrix of the ``labelled_table`` with the default inputs."""

    def with_features(df: DataFrame) -> DataFrame:
        extra_columns = df.drop(*BAR_KEY, *TARGET_COLUMNS, "known_at").columns
        return build_design_matrix(
            labelled_table(bars, df, feature_settings, staged),
            input_names(feature_settings),
            extra_columns,
        )

    def filter_design(df: DataFrame, condition: Column) -> Design:
        return build_design_from_bars(
            bars.filter(condition), df, feature_settings, staged
        )

    return Design(targets_df, with_features, filter_design)


def label_shares(labelled: DataFrame) -> DataFrame:
    """Compute each symbol's label distribution: ``samples``, the symbol's ``total`` and ``percent`` to two decimals."""
    counts = labelled.groupBy("symbol", "label").agg(*named(samples="count(*)"))
    # Decimal division represents ties exactly, so half-even rounding is applied correctly.
    fraction_expr = "CAST(samples AS DECIMAL(18)) / CAST(total AS DECIMAL(18))"
    return derive(
        derive(counts, total=f"sum(samples) {over(['symbol'])}"),
        percent=f"double(bround({fraction_expr}, 4) * 100)",
    )


def label_balance(
    bars: DataFrame, horizons: Sequence[int], thresholds: Sequence[float]
) -> DataFrame:
    """Count labels per symbol for every combination of horizon and threshold, in a single pass over the bars."""
    structs = []
    for horizon in horizons:
        return_column = f"future_return_{horizon}"
        for threshold in thresholds:
            label_expr = f"IF({return_column} IS NULL, NULL, {direction(return_column, threshold)})"
            count_fields = ", ".join(
                f"count_if({label_expr} = {value}) AS {name}"
                for name, value in LABEL_NAMES.items()
            )
            key_fields = f"{horizon} AS horizon, {double(threshold)} AS threshold"
            structs.append(
                f"struct({key_fields}, {count_fields}, avg(abs({return_column})) AS mean_abs_return)"
            )
    aggregated = (
        apply_recipe(bars, forward_returns(horizons))
        .groupBy("symbol")
        .agg(*named(_all=f"array({', '.join(structs)})"))
    )
    return aggregated.selectExpr("symbol", "inline(_all)").filter(
        "mean_abs_return IS NOT NULL"
    )


def label_thresholds(
    bars: DataFrame,
    horizon: int,
    neutral_fraction: float = 1 / 3,
    extreme_quantile: float = 0.99,
    accuracy: int = 4000,
) -> DataFrame:
    """Estimate the per-symbol threshold labelling ``neutral_fraction`` of bars neutral (rank error 1 / ``accuracy``)."""
    quantiles = f"array({double(neutral_fraction)}, {double(extreme_quantile)})"
    percentiles_expr = f"percentile_approx(abs(future_return), {quantiles}, {accuracy})"
    by_symbol = (
        apply_recipe(bars, forward_return(horizon))
        .filter("future_return IS NOT NULL")
        .groupBy("symbol")
    )
    return by_symbol.agg(
        *named(
            samples="count(*)",
            threshold=f"{percentiles_expr}[0]",
            extreme_move=f"{percentiles_expr}[1]",
        )
    )
