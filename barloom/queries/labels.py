"""Queries for labels, sample weights and walk-forward folds."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from barloom.functions import indicators
from barloom.functions.recipe import merge_recipes
from barloom.functions.sql import derive
from barloom.operators import folds, labels
from barloom.operators.averages import with_averages
from barloom.operators.folds import FOLD_KEY
from barloom.operators.macro import with_macro_closes
from barloom.operators.partitioning import join_per_series
from barloom.plans import training
from barloom.plans.daily import DerivedTables, daily_update
from barloom.plans.feature_tables import build_labelled
from barloom.queries import loading
from barloom.queries.features import with_feature_array
from barloom.schema import BAR_KEY
from barloom.settings import (
    TRAINING_LABELS,
    FeatureSettings,
    LabelSettings,
    ResearchSettings,
    SearchSettings,
)
from barloom.sources.scratch import materialize, new_scratch_path
from barloom.sources.tables import (
    read_bars_if_exists,
    read_table,
    read_tables,
    table_path,
)

FEATURES = FeatureSettings()
LABELS = LabelSettings()


def build_labelled_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table of features, forward returns, direction labels and context-based sample weights."""
    return with_feature_array(
        build_labelled(
            read_table(spark, data_dir, "bars"), new_scratch_path(spark, "labelled")
        )
    )


def run_daily_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily bar refresh and return the labelled table, marking each row as added, relabelled or kept."""
    instruments, *feeds = read_tables(
        spark, data_dir, "instruments", "broker_bars", "day_files"
    )
    output_dir = new_scratch_path(spark, "daily")
    settings = ResearchSettings(load=loading.SETTINGS)
    stored_bars = read_bars_if_exists(spark, table_path(data_dir, "bars"))
    initial_tables = DerivedTables(spark, output_dir, settings).follow_bars(
        join_per_series(stored_bars, instruments, "left_semi")
    )
    previous_labels = materialize(
        initial_tables.labelled.selectExpr(*BAR_KEY, "label AS _before"), "labels"
    )
    updated = with_feature_array(
        daily_update(instruments, *feeds, output_dir, settings, stored_bars).labelled
    )
    status = "CASE WHEN _before IS NULL THEN 'added' WHEN _before <> label THEN 'relabelled' ELSE 'kept' END"
    # Use a shuffle hash join to avoid sorting the wide rows, which would spill to disk.
    return derive(
        updated.join(previous_labels.hint("shuffle_hash"), list(BAR_KEY), "left"),
        status=status,
    ).drop("_before")


def forward_return_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each bar up, down or neutral by its forward return, without context rules."""
    labelled = labels.add_labels(read_table(spark, data_dir, "bars"))
    return labelled.select(
        *BAR_KEY,
        "close",
        "future_return",
        "future_log_return",
        "label",
        "sample_weight",
    )


def context_weighted_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label bars, upweighting those where a fair-value gap or breakout matches the direction of the forward return."""
    labelled = labels.add_labels(
        read_table(spark, data_dir, "bars"), signals=labels.weight_signals()
    )
    flags = ["bull_fvg", "bear_fvg", "breakout_up", "breakout_down"]
    return labelled.select(*BAR_KEY, "future_return", "label", *flags, "sample_weight")


def trend_filtered_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the original labels and a filtered version with counter-trend labels set to neutral."""
    closes = read_table(spark, data_dir, "bars").select(*BAR_KEY, "close")
    labelled = labels.add_labels(
        with_averages(closes, FEATURES), signals=indicators.trend(), outline=closes
    )
    return labelled.select(*BAR_KEY, "label", "trend_strength", "filtered_label")


def macro_weighted_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all context rules, downweighting signals unless the price has a strong negative correlation with DXY."""
    bars, quotes = read_tables(spark, data_dir, "bars", "macro_quotes")
    enriched_bars = with_macro_closes(
        with_averages(bars, FEATURES), quotes, ["dxy"], outline=bars
    )
    correlation = indicators.macro_correlations(["dxy"], FEATURES.correlation_window)
    signals = merge_recipes(labels.weight_signals(), indicators.trend(), correlation)
    labelled = labels.add_labels(
        enriched_bars, replace(LABELS, macro_column="dxy_cor"), signals, outline=bars
    )
    return labelled.select(
        *BAR_KEY, "label", "filtered_label", "dxy_cor", "sample_weight"
    )


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of the three label classes for each instrument."""
    return labels.label_shares(labels.add_labels(read_table(spark, data_dir, "bars")))


def training_label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class distribution of the training labels, which use complete rows and no threshold."""
    return labels.label_shares(labels.targets(read_table(spark, data_dir, "bars")))


def label_balance_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class balance across five horizons and two thresholds to help choose training settings."""
    thresholds = (TRAINING_LABELS.threshold, LABELS.threshold)
    return labels.label_balance(
        read_table(spark, data_dir, "bars"), FEATURES.horizons, thresholds
    )


def approx_label_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the threshold that labels a third of each instrument's bars neutral, and the size of its tail returns."""
    return labels.label_thresholds(read_table(spark, data_dir, "bars"), LABELS.horizon)


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 220 model inputs, label and sample weight for each labelled row."""
    bars = read_table(spark, data_dir, "bars")
    targets = materialize(
        labels.targets(bars).select(*BAR_KEY, "row_idx", "label", "sample_weight"),
        "targets",
    )
    return labels.build_design_matrix(
        labels.labelled_table(bars, targets), labels.input_names()
    )


def walk_forward_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rolling and expanding walk-forward folds for each labelled series."""
    targets, splits = _load_targets_and_folds(spark, data_dir)
    return folds.with_test_period(splits.drop("labelled_rows"), targets)


def purged_fold_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign rows to folds, marking training rows as purged when their label horizon overlaps the test period."""
    fold_rows = folds.assign_rows_to_folds(
        *_load_targets_and_folds(spark, data_dir), purge=TRAINING_LABELS.horizon
    )
    return fold_rows.select(*FOLD_KEY, "row_idx", "timestamp", "label", "role")


def tuning_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the fit/validation split of each first fold's training rows, including label counts."""
    return folds.holdout_summary(
        *_load_targets_and_folds(spark, data_dir), SearchSettings.fit_share
    )


def fold_training_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each training row's effective weight as its sample weight times its per-fold class weight."""
    weighted_rows = folds.training_weights(*_load_targets_and_folds(spark, data_dir))
    return weighted_rows.select(
        *FOLD_KEY, "row_idx", "label", "sample_weight", "class_weight", "weight"
    )


def fold_feature_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's standardisation parameters from each fold's training rows, and its scaled test mean."""
    training_data = training.prepare_from_bars(
        *read_tables(spark, data_dir, "bars", "instruments"), ResearchSettings()
    )
    return folds.feature_scaling(
        training_data.design, training_data.folds, training_data.inputs
    )


def _load_targets_and_folds(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    bars, instruments = read_tables(spark, data_dir, "bars", "instruments")
    targets = materialize(
        labels.targets(training.modelled_bars(bars, instruments)), "targets"
    )
    return targets, folds.walk_forward_folds(targets, instruments)
