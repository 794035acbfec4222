"""Recipes: composable time-series column definitions that track their lookback and lookahead."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field, replace
from itertools import zip_longest

from barloom.functions.sql import over

ColumnExpressions = Mapping[str, str]


def series_window(frame: str = "") -> str:
    """Build the window clause used by recipes, partitioned by symbol and chunk and ordered by timestamp."""
    return over(("symbol", "_chunk"), "timestamp", frame)


def lag_expr(column: str, offset: int) -> str:
    """Reference ``column`` lagged by ``offset`` rows. Only valid directly after the matching ``Recipe.recall``."""
    return f"_back{offset}.{column}" if offset else column


@dataclass(frozen=True)
class WindowStage:
    """One Spark window operator and the projections after it.

    Attributes:
        windows: window expressions keyed by column name.
        recalled: columns to lag, each mapped to its default value before the start of the series.
        distances: lag offsets, in rows.
        selects: row-level projections, applied in order.
    """

    windows: ColumnExpressions = field(default_factory=dict)
    recalled: ColumnExpressions = field(default_factory=dict)
    distances: frozenset[int] = frozenset()
    selects: tuple[ColumnExpressions, ...] = ()

    @property
    def uses_windows(self) -> bool:
        """Whether the stage depends on other rows."""
        return bool(self.windows or self.distances)


@dataclass(frozen=True)
class Recipe:
    """Named SQL expressions in dependency order.

    A name must always refer to the same quantity, because combined recipes share columns by name. Names that begin
    with an underscore are intermediate columns and are excluded from the result.

    Attributes:
        outputs: output column names, in order.
        before, after: number of preceding and following rows that a row's values depend on.
    """

    passes: tuple[WindowStage, ...] = ()
    outputs: tuple[str, ...] = ()
    before: int = 0
    after: int = 0

    def then(self, other: Recipe) -> Recipe:
        """Chain a recipe that depends on this recipe's columns."""
        stages = list(self.passes)
        for stage in other.passes:
            if stage.uses_windows or not stages:
                stages.append(stage)
            else:
                stages[-1] = replace(
                    stages[-1], selects=stages[-1].selects + stage.selects
                )
        return Recipe(
            tuple(stages),
            self.outputs + other.outputs,
            self.before + other.before,
            self.after + other.after,
        )

    def derive(self, columns: ColumnExpressions) -> Recipe:
        """Add columns computed from other columns in the same row."""
        return self.then(
            Recipe((WindowStage(selects=(columns,)),), _get_public_columns(columns))
        )

    def window(
        self, columns: ColumnExpressions, before: int = 0, after: int = 0
    ) -> Recipe:
        """Add window functions that read ``before`` preceding rows and ``after`` following rows."""
        return self.then(
            Recipe(
                (WindowStage(windows=columns),),
                _get_public_columns(columns),
                before,
                after,
            )
        )

    def recall(
        self, lags: Iterable[tuple[str, int]], absent: str = "double(NULL)"
    ) -> Recipe:
        """Register (column, offset) pairs for ``lag_expr``. A lag defaults to ``absent`` if its row does not exist."""
        pairs = [(column, offset) for column, offset in lags if offset]
        offsets = frozenset(offset for _, offset in pairs)
        lag_stage = WindowStage(
            recalled={column: absent for column, _ in pairs}, distances=offsets
        )
        return self.then(Recipe((lag_stage,), before=max(offsets, default=0)))

    @property
    def uses_windows(self) -> bool:
        """Whether any column depends on other rows."""
        return any(stage.uses_windows for stage in self.passes)

    def selects(self) -> Iterator[ColumnExpressions]:
        """Yield the columns to add or replace in each projection.

        Each stage packs the columns to lag into one struct, so it needs only one window function per offset.
        """
        seen: set[str] = set()

        def deduplicate(columns: ColumnExpressions) -> dict[str, str]:
            new_columns = {
                name: expression
                for name, expression in columns.items()
                if name not in seen
            }
            seen.update(new_columns)
            return new_columns

        for stage in self.passes:
            defaults = f"struct({', '.join(f'{value} AS {column}' for column, value in stage.recalled.items())})"
            lags = {
                f"_back{k}": f"lag(_recalled, {k}, {defaults}) {series_window()}"
                for k in sorted(stage.distances)
            }
            packed = (
                {"_recalled": f"struct({', '.join(stage.recalled)})"} if lags else {}
            )
            yield from filter(
                None,
                [
                    packed,
                    deduplicate(stage.windows) | lags,
                    *map(deduplicate, stage.selects),
                ],
            )


def merge_recipes(*recipes: Recipe) -> Recipe:
    """Merge independent recipes into shared window stages.

    Shorter recipes are aligned with the final stages to keep rows narrow for as long as possible.
    """
    stages = [
        WindowStage(
            _merged(stage.windows for stage in aligned_stages),
            _merged(stage.recalled for stage in aligned_stages),
            frozenset().union(*(stage.distances for stage in aligned_stages)),
            tuple(
                map(
                    _merged,
                    _zip_right_aligned([stage.selects for stage in aligned_stages], {}),
                )
            ),
        )
        for aligned_stages in _zip_right_aligned(
            [recipe.passes for recipe in recipes], WindowStage()
        )
    ]
    return Recipe(
        tuple(stages),
        tuple(dict.fromkeys(name for recipe in recipes for name in recipe.outputs)),
        max((recipe.before for recipe in recipes), default=0),
        max((recipe.after for recipe in recipes), default=0),
    )


def _zip_right_aligned(sequences: list[tuple], padding: object) -> list[tuple]:
    return list(zip_longest(*map(reversed, sequences), fillvalue=padding))[::-1]


def _merged(several: Iterable[ColumnExpressions]) -> ColumnExpressions:
    return {
        name: expression for columns in several for name, expression in columns.items()
    }


def _get_public_columns(columns: ColumnExpressions) -> tuple[str, ...]:
    return tuple(name for name in columns if not name.startswith("_"))
