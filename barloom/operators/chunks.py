"""Window functions over arbitrarily long series.

Partitioning a window by symbol causes skew, as the longest series runs in a single task. Instead, each series is split
into chunks of a few thousand rows, padded with copies of the neighbouring rows that their window frames need. Chunks
consist of whole time buckets (cells) and are planned from per-cell row counts, so gaps and irregular spacing do not
matter. The only per-series sort is over cells, whose number is bounded by the time range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from barloom.functions import clock
from barloom.functions.recipe import Recipe, series_window
from barloom.functions.sql import (
    PRECEDING_FRAME,
    CUMULATIVE_FRAME,
    derive,
    named,
    over,
    quote_identifiers,
)
from barloom.operators.partitioning import repartition_across_cores, add_time_bucket
from barloom.session import get_partition_count
from barloom.settings import Layout
from barloom.sources.scratch import materialize_bucketed

# Zero-based row index within the full series.
ROW_INDEX = Recipe().window(
    {
        "row_idx": f"coalesce(first(_start) {series_window(CUMULATIVE_FRAME)}, 0) + row_number() {series_window()} - 1"
    }
)
# The chunk in which a row's windows were computed. Grouping by symbol and chunk needs no extra shuffle.
CHUNK = Recipe().derive({"chunk": "_chunk"})


def apply_recipe(
    df: DataFrame,
    recipe: Recipe,
    outline: DataFrame | None = None,
    staged: bool = False,
    wanted: str | None = None,
) -> DataFrame:
    """Add the recipe's output columns to ``df``, which must be unique by ``symbol`` and ``timestamp``.

    ``outline`` is an optional, cheaper DataFrame with the same symbols and timestamps, used to plan the chunks.
    ``staged`` eagerly materializes the chunks with compression. The upstream shuffle files are several times larger
    and would otherwise stay on disk until the result is fully written.
    ``wanted`` is a SQL predicate on the input columns that filters the result. Chunks with no match are skipped.
    """
    passthrough_columns = [name for name in df.columns if name not in recipe.outputs]
    result = df.selectExpr(*quote_identifiers(passthrough_columns))
    if recipe.uses_windows:
        result = _build_overlapping_chunks(
            result, df if outline is None else outline, recipe.before, recipe.after
        )
        if wanted:
            chunk_window = series_window(
                "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
            )
            result = derive(
                result, _used=f"bool_or(({wanted}) AND _chunk = _home) {chunk_window}"
            ).filter("_used")
        if staged:
            num_buckets = get_partition_count(df.sparkSession)
            result = materialize_bucketed(
                result, "chunks", ["symbol", "_chunk"], num_buckets, compression="zstd"
            )
    for columns in recipe.selects():
        result = derive(result, columns)
    if recipe.uses_windows:
        result = result.filter("_chunk = _home")
    return (result.filter(wanted) if wanted else result).selectExpr(
        *quote_identifiers([*passthrough_columns, *recipe.outputs])
    )


def list_chunks(df: DataFrame) -> DataFrame:
    """Return every ``symbol`` and ``chunk`` pair that ``apply_recipe`` can assign to these rows."""
    chunk_size = Layout.of(df.sparkSession).chunk_rows
    row_counts = df.groupBy("symbol").agg(*named(_rows="count(*)"))
    return row_counts.selectExpr(
        "symbol", f"explode(sequence(0L, (_rows - 1) div {chunk_size})) AS chunk"
    )


def add_row_index(df: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Add ``row_idx``, the zero-based index of each row within its series, ordered by timestamp."""
    cell_expr = clock.time_bucket(Layout.of(df.sparkSession).cell_minutes)
    with_offsets = derive(df, _cell=cell_expr).join(
        _compute_cell_ranges(df, keys, cell_expr), [*keys, "_cell"]
    )
    row_number_expr = f"row_number() {over([*keys, '_cell'], 'timestamp')}"
    return with_offsets.selectExpr(
        *quote_identifiers(df.drop("row_idx").columns),
        f"_start + {row_number_expr} - 1 AS row_idx",
    )


def with_last_known(df: DataFrame, output_column: str, value_expr: str) -> DataFrame:
    """Add ``output_column``, the last non-null value of SQL ``value_expr`` over all preceding rows of the series."""
    bucket_key = ["symbol", "_bucket"]
    bucketed = derive(add_time_bucket(df), _value=value_expr)
    closing_values = bucketed.groupBy(*bucket_key).agg(
        *named(_closing="max_by(_value, IF(_value IS NULL, NULL, timestamp))")
    )
    opening_values = closing_values.selectExpr(
        *bucket_key,
        f"last(_closing, true) {over(['symbol'], '_bucket', PRECEDING_FRAME)} AS _opening",
    )
    last_known_expr = f"coalesce(last(_value, true) {over(bucket_key, 'timestamp', PRECEDING_FRAME)}, _opening) AS {output_column}"
    return bucketed.join(opening_values, bucket_key, "left").selectExpr(
        *quote_identifiers(df.columns), last_known_expr
    )


def _compute_cell_ranges(
    df: DataFrame, keys: Sequence[str], cell_expr: str
) -> DataFrame:
    """Return the non-empty cells of each series with their row index ranges, ``[_start, _end)``."""
    counts = df.groupBy(*keys, *named(_cell=cell_expr)).agg(*named(_rows="count(*)"))
    return derive(
        derive(counts, _end=f"sum(_rows) {over(keys, '_cell', CUMULATIVE_FRAME)}"),
        _start="_end - _rows",
    )


def _build_overlapping_chunks(
    df: DataFrame, outline: DataFrame, lookback: int, lookahead: int
) -> DataFrame:
    """Replicate each row to its own chunk (``_home``) and to every other ``_chunk`` whose window frames include it."""
    layout = Layout.of(df.sparkSession)
    cell_expr = clock.time_bucket(layout.cell_minutes)
    chunk_size = layout.chunk_rows
    cells = derive(
        _compute_cell_ranges(outline, ["symbol"], cell_expr),
        _home=f"_start div {chunk_size}",
    )
    target_chunks = ["array(_home)"]
    if lookback:
        target_chunks.append(
            f"sequence(_end div {chunk_size}, (_end + {lookback - 1}) div {chunk_size})"
        )
    if lookahead:
        cells = derive(cells, _previous_home=f"lag(_home) {over(['symbol'], '_cell')}")
        target_chunks.append(
            f"collect_set(_previous_home) {over(['symbol'], '_start', f'RANGE {lookahead - 1} PRECEDING')}"
        )
    chunks_expr = f"array_distinct(concat({', '.join(target_chunks)})) AS _chunks"
    chunk_lookup = cells.selectExpr("symbol", "_cell", "_start", "_home", chunks_expr)

    # Most series fit in their first chunk. Excluding them keeps the lookup small enough to broadcast on larger inputs.
    assigned = derive(df, _cell=cell_expr).join(
        chunk_lookup.filter("array_max(_chunks) > 0"), ["symbol", "_cell"], "left"
    )
    replicated = assigned.selectExpr(
        *quote_identifiers(df.columns),
        "_start",
        "coalesce(_home, 0) AS _home",
        "explode(coalesce(_chunks, array(0L))) AS _chunk",
    )
    return repartition_across_cores(replicated, "symbol", "_chunk")
