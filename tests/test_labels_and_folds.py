"""Tests for labels, sample weights and folds against hand-computed expected values."""

import pytest

from barloom.functions.sql import derive
from barloom.operators import folds, labels
from barloom.settings import LabelSettings
from tests.comparing import values
from tests.market import at, make_bars, make_df, make_instrument


def derive_from_rising_bars(spark, **columns):
    return derive(
        make_df(
            spark, make_bars([100 * 1.01**row_idx for row_idx in range(6)]), "bars"
        ),
        columns,
    )


def make_labeled_rows(spark, label_list):
    rows = [
        ("A", row_idx, at(row_idx), label, 1.0)
        for row_idx, label in enumerate(label_list)
    ]
    return make_df(
        spark,
        rows,
        "symbol string, row_idx bigint, timestamp timestamp, label int, sample_weight double",
    )


def build_walk_forward_folds(spark, labeled_df, window_size, num_splits):
    instrument = make_instrument(
        "A",
        rolling_window=window_size,
        expanding_window=window_size,
        test_splits=num_splits,
    )
    return folds.walk_forward_folds(
        labeled_df, make_df(spark, [instrument], "instruments")
    )


def test_directional_labels_require_return_beyond_threshold(spark):
    bars_df = make_df(spark, make_bars([100, 101, 101, 99]), "bars")
    assert values(
        labels.add_labels(bars_df, LabelSettings(horizon=1, threshold=0)), "label"
    ) == [1, 0, -1]


def test_weight_boosts_compound_on_neutral_rows_unless_context_is_disabled(spark):
    bars_df = derive_from_rising_bars(
        spark, bull_fvg="1", bear_fvg="0", breakout_up="1", breakout_down="0"
    )
    boosted_df = labels.add_labels(bars_df, LabelSettings(threshold=0.5))
    assert (
        values(boosted_df, "label", "sample_weight") == [(0, pytest.approx(2.52))] * 3
    )
    assert values(
        labels.add_labels(bars_df, LabelSettings(use_context=False)), "sample_weight"
    ) == [1, 1, 1]
    assert (
        values(labels.add_labels(bars_df.drop("bear_fvg")), "sample_weight")
        == [1.8] * 3
    )


def test_trend_filter_overrides_labels_only_when_enabled(spark):
    bars_df = derive_from_rising_bars(
        spark, trend_dir=f"IF(timestamp = '{at(15)}Z', -1, 1)", dollar="-0.2D"
    )
    unfiltered_df = labels.add_labels(
        bars_df, LabelSettings(horizon=1, macro_column="dollar")
    )
    assert values(unfiltered_df, "label") == [1] * 5
    assert values(unfiltered_df, "sample_weight") == [1, 1, 0.6, 1, 1]
    assert values(
        labels.add_labels(bars_df, LabelSettings(horizon=1, trend_filter=True)), "label"
    ) == [0, 0, 1, 0, 0]


def test_unknown_macro_column_raises(spark):
    with pytest.raises(ValueError, match="dxy_corr"):
        labels.add_labels(
            derive_from_rising_bars(spark, dxy_cor="0D"),
            LabelSettings(macro_column="dxy_corr"),
        )


def test_label_shares_round_half_to_even(spark):
    shares_df = labels.label_shares(make_labeled_rows(spark, [-1] + [0] * 3 + [1] * 28))
    assert values(shares_df, "percent", order="label") == [3.12, 9.38, 87.5]


@pytest.mark.parametrize(
    "name", ["future_log_return", "Future_high", "label", "sample_weight", "row_idx"]
)
def test_design_matrix_rejects_target_and_reserved_columns(spark, name):
    with pytest.raises(ValueError, match=f"may not be model inputs: {name}"):
        labels.build_design_matrix(make_labeled_rows(spark, []), ["close", name])


@pytest.mark.parametrize(
    ("rows", "count", "tests"),
    [
        (23, 3, [(10, 14), (14, 18), (18, 22)]),
        (12, 5, [(10, 11), (11, 12)]),
        (10, 5, []),
        (23, 0, []),
        (23, -1, []),
    ],
)
def test_fold_bounds(spark, rows, count, tests):
    folds_df = build_walk_forward_folds(
        spark, make_labeled_rows(spark, [0] * rows), 10, count
    )
    actual = values(
        folds_df, "strategy", "train_start", "test_start", "test_end", order="fold"
    )
    expected = [("expanding", 0, *test) for test in tests] + [
        ("rolling", test[0] - 10, *test) for test in tests
    ]
    assert sorted(actual) == expected


def test_training_window_shorter_than_purge_is_fully_purged(spark):
    df = make_labeled_rows(spark, [0] * 4)
    assigned_df = folds.assign_rows_to_folds(
        df, build_walk_forward_folds(spark, df, 2, 1), purge=3
    ).filter("strategy = 'rolling'")
    assert values(assigned_df, "role") == ["purged", "purged", "test", "test"]


def test_class_weights_use_only_training_rows(spark):
    df = make_labeled_rows(spark, [1, 1, 1, -1, -1, 0, 0, 0])
    weights_df = folds.training_weights(
        df, build_walk_forward_folds(spark, df, 6, 1)
    ).filter("strategy = 'rolling'")
    assert values(weights_df, "class_weight") == pytest.approx([2 / 3] * 3 + [1, 1, 2])
