"""Rolling statistics over the last N rows of a series, null unless all N values are present.

Spark re-evaluates a sliding frame for every row, so a 100-row frame costs 100 updates per row and statistic. This
module builds each window from pre-aggregated segments instead: ten lags aggregate ten rows, and ten lags of that
aggregate cover a hundred. Windows of different lengths share segments.

Intermediate columns represent missing values as NaN. It propagates through every window that contains it just as null
would, but the generated code needs no null checks. Final results convert NaN back to null.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from math import comb
from typing import NamedTuple

from barloom.functions.recipe import Recipe, lag_expr, merge_recipes
from barloom.functions.sql import double

_PIECES_PER_WINDOW = 10
# Spark would treat the cast alone as nullable.
_NAN = "coalesce(double('nan'), 0D)"
_UNDEFINED = "double(NULL)"


class RollingExpression(NamedTuple):
    """A SQL expression and the recipe that must be applied immediately before it."""

    value: str
    recipe: Recipe


def earlier(column: str, lag: int) -> RollingExpression:
    """Return the value ``lag`` rows back, reusing the lag offsets that the rolling windows already need."""
    segment_lag = _split_window(lag + 1)[-1][0]
    if segment_lag == lag:
        return RollingExpression(
            lag_expr(column, segment_lag), Recipe().recall([(column, segment_lag)])
        )
    inner = earlier(column, lag - segment_lag)
    name = f"_{column}_earlier{lag - segment_lag}"
    return RollingExpression(
        lag_expr(name, segment_lag),
        inner.recipe.derive({name: inner.value}).recall([(name, segment_lag)]),
    )


def total(column: str, length: int) -> RollingExpression:
    """Return the rolling sum."""
    return _finalize_rolling(
        _aggregate_window_segments(_null_to_nan(column), length, "sum", " + ".join)
    )


def highest(column: str, length: int) -> RollingExpression:
    """Return the rolling maximum."""
    return _finalize_rolling(
        _aggregate_window_segments(_null_to_nan(column), length, "max", _greatest)
    )


def lowest(column: str, length: int) -> RollingExpression:
    """Return the rolling minimum, computed as ``-max(-x)`` because Spark orders NaN above every number."""
    name = f"_{column}_negated"
    negated = RollingExpression(
        name, Recipe().derive({name: f"coalesce(-{column}, {_NAN})"})
    )
    max_expr, recipe = _finalize_rolling(
        _aggregate_window_segments(negated, length, "max", _greatest)
    )
    return RollingExpression(f"(-{max_expr})", recipe)


@dataclass(frozen=True)
class Quantiles:
    """Exact rolling quantiles with linear interpolation."""

    column: str
    length: int

    @property
    def recipe(self) -> Recipe:
        """The recipe that collects and sorts the values in each window."""
        window = _aggregate_window_segments(
            _null_to_nan(self.column),
            self.length,
            "all",
            of_pieces=lambda arrays: f"concat({', '.join(arrays)})",
            of_rows=lambda values: f"array({', '.join(values)})",
            absent=f"array({_NAN})",
        )
        return window.recipe.derive({self._sorted: f"sort_array({window.value})"})

    def at(self, probability: float) -> str:
        """Return the quantile at ``probability``, between 0 and 1."""
        position = probability * (self.length - 1)
        lower, upper = (
            f"{self._sorted}[{min(int(position) + step, self.length - 1)}]"
            for step in (0, 1)
        )
        interpolated = f"{lower} + {double(position % 1)} * ({upper} - {lower})"
        return f"IF(isnan(element_at({self._sorted}, -1)), NULL, {interpolated})"

    @property
    def _sorted(self) -> str:
        return f"_{self.column}_sorted{self.length}"


@dataclass(frozen=True)
class Moments:
    """Rolling mean, standard deviation and, with ``order`` 4, skewness and kurtosis.

    All are computed from power sums centred on the current row's value. That value is in the window, so the sums scale
    with the spread of the data rather than its magnitude, and a constant window gives exactly zero.
    """

    column: str
    length: int
    order: int = 2

    @property
    def recipe(self) -> Recipe:
        """The recipe that computes the power sums."""
        segments = _split_window(self.length)
        powers = range(1, self.order + 1)
        moments_by_size = {
            size: replace(self, length=size) for _, size in segments if size > 1
        }
        required_lags = [(self._current, lag) for lag, _ in segments]
        required_lags += [
            (moments_by_size[size].sum(power), lag)
            for lag, size in segments
            if size > 1
            for power in powers
        ]
        sums = {
            self.sum(power): " + ".join(
                self._moved(power, *segment) for segment in segments
            )
            for power in powers
        }
        base_recipe = (
            merge_recipes(*(m.recipe for m in moments_by_size.values()))
            if moments_by_size
            else _null_to_nan(self.column).recipe
        )
        return base_recipe.recall(required_lags, _NAN).derive(sums)

    def sum(self, power: int) -> str:
        """Return the name of the column holding the window's sum of ``(value - current) ** power``."""
        return f"_{self.column}_power{power}_{self.length}"

    def shift(self, lag: int) -> str:
        """Return the value ``lag`` rows back minus the current value."""
        return f"({lag_expr(self._current, lag)} - {self._current})"

    @property
    def offset(self) -> str:
        """The mean minus the current value."""
        return f"({self.sum(1)} * {double(1 / self.length)})"

    @property
    def squares(self) -> str:
        """The sum of squared deviations from the mean."""
        return f"({self.sum(2)} - {self.sum(1)} * {self.offset})"

    @property
    def mean(self) -> str:
        """The rolling mean."""
        return _nan_to_null(f"{self._current} + {self.sum(1)} / {double(self.length)}")

    @property
    def std(self) -> str:
        """The sample standard deviation."""
        return _nan_to_null(self._deviation) if self.length > 1 else _UNDEFINED

    @property
    def zscore(self) -> str:
        """The z-score of the current value; null if all values are equal."""
        return (
            _nan_to_null(f"try_divide(0D - {self.offset}, {self._deviation})")
            if self.length > 1
            else _UNDEFINED
        )

    @property
    def skewness(self) -> str:
        """The bias-corrected skewness; 0 if all values are equal."""
        n, offset = self.length, self.offset
        if n < 3:
            return _UNDEFINED
        sum_cubes = f"({self.sum(3)} - {offset} * (3D * {self.sum(2)} - 2D * {offset} * {self.sum(1)}))"
        scaled = f"try_divide({double(n / (n - 2))} * {sum_cubes}, {self.squares} * {self._deviation})"
        return _nan_to_null(f"coalesce({scaled}, 0D)")

    @property
    def kurtosis(self) -> str:
        """The bias-corrected excess kurtosis; -3 if all values are equal."""
        n, offset = self.length, self.offset
        if n < 4:
            return _UNDEFINED
        inner = f"4D * {self.sum(3)} - {offset} * (6D * {self.sum(2)} - 3D * {offset} * {self.sum(1)})"
        biased = f"try_divide({double(n)} * ({self.sum(4)} - {offset} * ({inner})), {self.squares} * {self.squares})"
        corrected = f"({double(n + 1)} * ({biased} - 3D) + 6D) * {double((n - 1) / ((n - 2) * (n - 3)))}"
        return _nan_to_null(f"coalesce({corrected}, -3D)")

    @property
    def _current(self) -> str:
        return _null_to_nan(self.column).value

    @property
    def _deviation(self) -> str:
        return f"sqrt({self.squares} * {double(1 / (self.length - 1))})"

    def _moved(self, power: int, lag: int, size: int) -> str:
        """Re-centre a segment's power sum from its latest value to the current value using the binomial theorem."""
        shift = self.shift(lag)
        segment = replace(self, length=size)
        if size == 1:
            return " * ".join([shift] * power)
        if lag == 0:
            return segment.sum(power)
        recentred = double(size)
        for k in range(1, power + 1):
            coefficient = f"{double(comb(power, k))} * " if k < power else ""
            recentred = f"({recentred} * {shift} + {coefficient}{lag_expr(segment.sum(k), lag)})"
        return recentred


def correlation(left: str, right: str, length: int) -> RollingExpression:
    """Return the rolling Pearson correlation from the centred sums of ``Moments``; null if either side is constant."""
    x = Moments(left, length)
    y = Moments(right, length)
    products = _sum_cross_products(x, y)
    corr = f"try_divide({products.value} - {x.sum(1)} * {y.offset}, sqrt({x.squares} * {y.squares}))"
    return _finalize_rolling(
        RollingExpression(
            f"IF(abs({corr}) > 1D, signum({corr}), {corr})", products.recipe
        )
    )


def _sum_cross_products(x: Moments, y: Moments) -> RollingExpression:
    """Return the rolling sum of cross products of two columns, each centred on its current value."""
    terms, required_lags, sums_by_size = [], [], {}
    for lag, size in _split_window(x.length):
        dx, dy = x.shift(lag), y.shift(lag)
        if size == 1:
            terms.append(f"{dx} * {dy}")
            continue
        segment_moments = replace(x, length=size), replace(y, length=size)
        segment = sums_by_size[size] = sums_by_size.get(size) or _sum_cross_products(
            *segment_moments
        )
        sum_x, sum_y = (lag_expr(moments.sum(1), lag) for moments in segment_moments)
        terms.append(
            f"({lag_expr(segment.value, lag)} + {dx} * {sum_y} + {dy} * ({sum_x} + {double(size)} * {dx}))"
        )
        required_lags.append((segment.value, lag))
    name = f"_{x.column}_times_{y.column}_{x.length}"
    lag_recipe = merge_recipes(*(expr.recipe for expr in sums_by_size.values())).recall(
        required_lags, _NAN
    )
    return RollingExpression(
        name,
        merge_recipes(lag_recipe, x.recipe, y.recipe).derive({name: " + ".join(terms)}),
    )


def _split_window(length: int) -> list[tuple[int, int]]:
    """Split a window into at most ten segments, returned as (lag from the current row, size) pairs."""
    size = 1
    while size * _PIECES_PER_WINDOW < length:
        size *= _PIECES_PER_WINDOW
    return [(lag, min(size, length - lag)) for lag in range(0, length, size)]


def _aggregate_window_segments(
    source: RollingExpression,
    length: int,
    kind: str,
    of_pieces: Callable[[list[str]], str],
    of_rows: Callable[[list[str]], str] | None = None,
    absent: str = _NAN,
) -> RollingExpression:
    """Build an intermediate column that aggregates a window by combining the partial aggregates of its segments."""
    name = f"{source.value}_{kind}{length}"
    if length <= _PIECES_PER_WINDOW:
        required_lags = [(source.value, lag) for lag in range(length)]
        lag_recipe = source.recipe.recall(required_lags, _NAN)
        combine = of_rows or of_pieces
    else:
        segments = _split_window(length)
        aggs_by_size = {
            size: _aggregate_window_segments(
                source, size, kind, of_pieces, of_rows, absent
            )
            for _, size in (segments[0], segments[-1])
        }
        required_lags = [(aggs_by_size[size].value, lag) for lag, size in segments]
        lag_recipe = merge_recipes(
            *(agg.recipe for agg in aggs_by_size.values())
        ).recall(required_lags, absent)
        combine = of_pieces
    return RollingExpression(
        name,
        lag_recipe.derive({name: combine([lag_expr(*spec) for spec in required_lags])}),
    )


def _null_to_nan(column: str) -> RollingExpression:
    name = f"_{column}_or_nan"
    return RollingExpression(
        name, Recipe().derive({name: f"coalesce({column}, {_NAN})"})
    )


def _nan_to_null(expr: str) -> str:
    return f"nanvl({expr}, {_UNDEFINED})"


def _finalize_rolling(intermediate: RollingExpression) -> RollingExpression:
    return RollingExpression(_nan_to_null(intermediate.value), intermediate.recipe)


def _greatest(values: list[str]) -> str:
    return f"greatest({', '.join(values)})" if len(values) > 1 else values[0]
