"""Walk-forward folds, defined as ``row_idx`` ranges in which the test rows always follow the training rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import get

from barloom.functions.sql import derive, double, named, over, text_array
from barloom.operators.design import Design
from barloom.operators.labels import LABEL_NAMES
from barloom.operators.partitioning import join_ranges
from barloom.settings import STRATEGIES

FOLD_KEY = ("symbol", "strategy", "fold")


def walk_forward_folds(
    labelled: DataFrame, instruments: DataFrame, strategies: Sequence[str] = STRATEGIES
) -> DataFrame:
    """Compute each fold's training range ``[train_start, test_start)`` and test range ``[test_start, test_end)``.

    The rows after an instrument's first window are split into ``test_splits`` equal ranges, and any remainder is never
    tested. A rolling fold trains on a fixed-size window, an expanding fold on all preceding rows.
    """
    row_counts = (
        labelled.groupBy("symbol")
        .agg(*named(labelled_rows="count(*)"))
        .join(instruments, "symbol")
    )
    window_sizes = ", ".join(
        f"'{strategy}', bigint({strategy}_window)" for strategy in strategies
    )
    strategy_windows = row_counts.selectExpr(
        "*", f"explode(map({window_sizes})) AS (strategy, _window)"
    )
    fold_counts = derive(
        strategy_windows, _folds="int(least(test_splits, labelled_rows - _window))"
    ).filter("_folds > 0")
    folds = derive(fold_counts, _length="(labelled_rows - _window) div _folds")
    return folds.selectExpr("*", "explode(sequence(1, _folds)) AS fold").selectExpr(
        *FOLD_KEY,
        "IF(strategy = 'rolling', (fold - 1) * _length, 0) AS train_start",
        "_window + (fold - 1) * _length AS test_start",
        "_window + fold * _length AS test_end",
        "labelled_rows",
    )


def purged(folds: DataFrame, num_rows: int) -> DataFrame:
    """Add ``train_end``, purging the last ``num_rows`` training rows because their labels leak test data."""
    return derive(folds, train_end=f"greatest(train_start, test_start - {num_rows})")


def build_holdout_folds(folds: DataFrame, fit_fraction: float) -> DataFrame:
    """Split each first fold's training range into a holdout fold: earlier rows to fit, later rows to validate."""
    split_expr = (
        f"train_start + floor({double(fit_fraction)} * (test_start - train_start))"
    )
    return derive(
        folds.filter("fold = 1"), test_start=split_expr, test_end="test_start"
    )


def with_test_period(folds: DataFrame, labelled: DataFrame) -> DataFrame:
    """Add ``first_test`` and ``last_test``, the timestamps of each fold's first and last test row."""
    test_bounds = folds.selectExpr(
        "*", "explode(array(test_start, test_end - 1)) AS row_idx"
    )
    with_timestamps = labelled.select("symbol", "row_idx", "timestamp").join(
        test_bounds, ["symbol", "row_idx"]
    )
    return with_timestamps.groupBy(*folds.columns).agg(
        *named(first_test="min(timestamp)", last_test="max(timestamp)")
    )


def assign_rows_to_folds(
    labelled: DataFrame, folds: DataFrame, purge: int = 0
) -> DataFrame:
    """Join each row to every fold that contains it and add its ``role``: train, purged or test."""
    role_expr = "CASE WHEN row_idx >= test_start THEN 'test' WHEN row_idx >= train_end THEN 'purged' ELSE 'train' END"
    return derive(
        join_ranges(labelled, purged(folds, purge), "train_start", "test_end"),
        role=role_expr,
    )


def holdout_summary(
    labelled: DataFrame, folds: DataFrame, fit_fraction: float
) -> DataFrame:
    """Return the size, time range and label counts of the fit and validation splits from ``build_holdout_folds``."""
    splits = derive(
        assign_rows_to_folds(labelled, build_holdout_folds(folds, fit_fraction)),
        role="IF(role = 'test', 'validate', 'fit')",
    )
    label_counts = {
        name: f"count_if(label = {label})" for name, label in LABEL_NAMES.items()
    }
    return splits.groupBy("symbol", "strategy", "role").agg(
        *named(
            samples="count(*)",
            first_timestamp="min(timestamp)",
            last_timestamp="max(timestamp)",
            **label_counts,
        )
    )


def training_weights(labelled: DataFrame, folds: DataFrame) -> DataFrame:
    """Return each fold's training rows with a balanced ``class_weight`` and the effective sample ``weight``."""
    labels = list(LABEL_NAMES.values())
    counts_expr = (
        f"map({', '.join(f'{label}, count_if(label = {label})' for label in labels)})"
    )
    num_classes_expr = " + ".join(f"int(bool_or(label = {label}))" for label in labels)
    train_df = join_ranges(labelled, folds, "train_start", "test_start")
    class_counts = train_df.groupBy(*folds.columns).agg(
        *named(_counts=counts_expr, _classes=num_classes_expr)
    )
    class_weight_expr = "(test_start - train_start) / (_classes * _counts[label])"
    with_counts = join_ranges(labelled, class_counts, "train_start", "test_start")
    weighted = derive(
        with_counts,
        class_weight=class_weight_expr,
        weight=f"sample_weight * ({class_weight_expr})",
    )
    return weighted.drop("_counts", "_classes")


def feature_scaling(
    design: Design | DataFrame, folds: DataFrame, input_columns: Sequence[str]
) -> DataFrame:
    """Compute the training ``center`` and ``scale`` and the standardised ``test_mean`` for each fold and feature.

    Folds overlap heavily, so statistics are computed once per segment between consecutive fold bounds, then merged.
    """
    bounds = folds.selectExpr(
        "symbol", "explode(array(train_start, test_start, test_end)) AS _from"
    ).distinct()
    segments = derive(bounds, _until=f"lead(_from) {over(['symbol'], '_from')}")
    design = Design.of(design)
    segmented = design.with_features(
        join_ranges(design.rows, segments, "_from", "_until")
    )
    # With a non-outer explode, Spark would recompute all features just to check that the array is non-empty.
    feature_values = segmented.selectExpr(
        "symbol", "_from", "posexplode_outer(features) AS (_input, _value)"
    )
    segment_stats = feature_values.groupBy("symbol", "_from", "_input").agg(
        *named(
            _rows="count(*)",
            _mean="avg(_value)",
            _spread="var_pop(_value)",
            _min="min(_value)",
            _max="max(_value)",
        )
    )
    fold_segments = folds.join(bounds, "symbol").filter(
        "_from >= train_start AND _from < test_end"
    )
    fold_segment_stats = segment_stats.join(
        derive(fold_segments, _trains="_from < test_start"), ["symbol", "_from"]
    )

    def weighted_mean_expr(value: str, condition: str, window: str = "") -> str:
        return f"sum(IF({condition}, _rows * ({value}), 0)) {window} / sum(IF({condition}, _rows, 0)) {window}"

    with_center = derive(
        fold_segment_stats,
        center=weighted_mean_expr("_mean", "_trains", over([*FOLD_KEY, "_input"])),
    )
    is_constant = "min(IF(_trains, _min, NULL)) = max(IF(_trains, _max, NULL))"
    scale_expr = f"IF({is_constant}, 1D, sqrt({weighted_mean_expr('_spread + pow(_mean - center, 2)', '_trains')}))"
    scaling_stats = with_center.groupBy(*FOLD_KEY, "_input", "center").agg(
        *named(
            scale=scale_expr,
            test_mean=f"try_divide({weighted_mean_expr('_mean - center', 'NOT _trains')}, {scale_expr})",
        )
    )
    feature_name = get(text_array(input_columns), "_input").alias("feature")
    return scaling_stats.select(*FOLD_KEY, feature_name, "center", "scale", "test_mean")
