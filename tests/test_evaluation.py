"""Tests for metrics, equity curves and the evaluation job against hand-computed results."""

import pytest

from barloom.operators import evaluation, spells
from tests.comparing import values
from tests.market import at, make_df

RETURNS_SCHEMA = "symbol string, timestamp timestamp, future_return double"


def predictions(spark, predicted, truth=None, folds=None):
    rows = zip(folds or [1] * len(predicted), truth or predicted, predicted)
    records = [
        ("A", "m", "s", fold, at(30 * i), *label_pair)
        for i, (fold, *label_pair) in enumerate(rows)
    ]
    return make_df(spark, records, "predictions")


def returns(spark, future_returns):
    return make_df(
        spark,
        [("A", at(30 * i), value) for i, value in enumerate(future_returns)],
        RETURNS_SCHEMA,
    )


def positions(spark, signals, future_returns, **kwargs):
    return evaluation.predictions_to_positions(
        predictions(spark, signals, **kwargs), returns(spark, future_returns)
    )


@pytest.mark.usefixtures("tiny_pieces")
def test_costs_equity_and_trades(spark):
    df = positions(spark, [1, 1, -1, 0], [0.01, -0.02, -0.01, 0.03])
    net_returns, equity = zip(
        *values(evaluation.stitched_curves(df), "net_return", "equity")
    )
    assert net_returns == pytest.approx([0.0098, -0.02, 0.0096, -0.0002])
    assert equity == pytest.approx([1.0098, 0.989604, 0.999104, 0.998904], abs=1e-6)
    report = values(
        evaluation.fold_report(df), "sharpe", "max_drawdown", "winrate", order="fold"
    )
    assert report == [pytest.approx((-4.443634, -0.02, 0.5))]
    assert values(
        spells.extract_trades(df, 0.0002), "net_return", order="entered"
    ) == pytest.approx([-0.0104, 0.0096])


def test_macro_scores_include_labels_seen_only_in_predictions(spark):
    report = evaluation.fold_report(
        positions(spark, [1, 1, -1, -1, 0], [], truth=[1, 1, 1, -1, -1])
    )
    scores = values(
        report, "accuracy", "precision_macro", "recall_macro", "f1_macro", order="fold"
    )
    assert scores == [pytest.approx((0.6, 0.5, 7 / 18, 13 / 30))]


@pytest.mark.parametrize(
    ("count", "chosen"), [(2, [2, 3]), (3, [2, 3, 4]), (1, []), (0, [])]
)
def test_select_best_folds_breaks_ties_by_fold_number(spark, count, chosen):
    df = predictions(spark, [1, 1, 1, 1], truth=[0, 1, 1, 1], folds=[1, 2, 3, 4])
    assert (
        values(evaluation.select_best_folds(df, count), "fold", order="place") == chosen
    )


def test_vote_follows_majority_and_takes_no_position_on_tie(spark):
    votes = {"first": [1, 1, -1], "second": [1, -1, 0], "third": [1, 0]}
    records = [
        ("A", model, "s", 1, at(30 * i), 0, vote)
        for model in votes
        for i, vote in enumerate(votes[model])
    ]
    report = evaluation.majority_vote_results(
        make_df(spark, records, "predictions"), returns(spark, [0.01, 0.5, -0.02])
    )
    result = values(
        report, "samples", "unanimous", "turnover", "net_sum", order="symbol"
    )
    assert result == [pytest.approx((3, 1 / 3, 3, 0.0294))]
