"""Classification and return metrics. All aggregates support partial aggregation, so groups can be any size."""

from __future__ import annotations

from math import sqrt

from barloom.functions.sql import double

LABELS = (-1, 0, 1)

ACCURACY = "count_if(y_true = y_pred) / count(*)"
WINRATE = "count_if(net_return > 0) / count(*)"
MAX_DRAWDOWN = "coalesce(min(drawdown), 0D)"
TURNOVER = "sum(traded)"


def class_scores(label: int) -> dict[str, str]:
    """Return counts, precision, recall and F1 for one label; a metric with a zero denominator is 0."""
    actual = f"count_if(y_true = {label})"
    predicted = f"count_if(y_pred = {label})"
    true_positives = f"count_if(y_true = {label} AND y_pred = {label})"
    return {
        "actual": actual,
        "predicted": predicted,
        "hits": true_positives,
        "precision": f"{true_positives} / greatest({predicted}, 1)",
        "recall": f"{true_positives} / greatest({actual}, 1)",
        "f1": f"2 * {true_positives} / greatest({actual} + {predicted}, 1)",
    }


def macro_average(metric: str) -> str:
    """Return the unweighted mean ``precision``, ``recall`` or ``f1`` over labels found in ``y_true`` or ``y_pred``."""
    per_class = [class_scores(label) for label in LABELS]
    num_present = " + ".join(
        f"int({scores['actual']} + {scores['predicted']} > 0)" for scores in per_class
    )
    return f"({' + '.join(scores[metric] for scores in per_class)}) / ({num_present})"


def sharpe(periods_per_year: int) -> str:
    """Return the annualised Sharpe ratio of ``net_return``, using ``stddev_pop``; 0 if all returns are equal."""
    annualised = f"try_divide(avg(net_return), stddev_pop(net_return)) * {double(sqrt(periods_per_year))}"
    return f"IF(min(net_return) = max(net_return), 0D, {annualised})"


def net_return(
    position: str, previous_position: str, future_return: str, cost: str
) -> str:
    """Compute a position's return for one row, net of the transaction cost of the position change."""
    return f"({position} * {future_return} - {cost} * abs({position} - {previous_position}) + 0D)"
