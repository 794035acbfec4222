"""Exponential moving averages (EMAs) over the full history of arbitrarily long series.

An EMA depends on every earlier close, so it cannot be computed from overlapping chunks. The dependency is linear,
however: each time bucket is reduced to a state transition, the transitions are composed per series, and each bucket's
EMAs are then computed from its exact initial state.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from barloom.functions.smoothing import (
    INITIAL_STATE,
    NO_PRIOR_CLOSE_GAP,
    SegmentTransition,
    SmoothingFactors,
    compute_ema_states,
    propagate_states,
    compute_transitions,
)
from barloom.functions.sql import derive, over, quote_identifiers
from barloom.operators.partitioning import add_time_bucket
from barloom.settings import FeatureSettings

EMA_STATE_COLUMNS = ("_fast", "_slow", "_signal", "_silence")
_BUCKET_KEY = ("symbol", "_bucket")


def with_averages(
    bars: DataFrame, settings: FeatureSettings, initial_state: DataFrame | None = None
) -> DataFrame:
    """Add the ``EMA_STATE_COLUMNS`` used by ``indicators.trend``; they are null before a series' first close.

    Pass ``initial_state`` to resume an earlier run. It holds each symbol's EMA state at the row preceding these bars.
    """
    factors = SmoothingFactors(
        *(
            2 / (span + 1)
            for span in (settings.fast_span, settings.slow_span, settings.signal_span)
        )
    )

    def compute_bucket_transitions(table: pa.Table, starts: np.ndarray) -> pa.Table:
        transition = compute_transitions(
            _columns_to_numpy(table, ["close"])[0], starts, factors
        )
        return _append_columns(
            table.select(_BUCKET_KEY).take(starts),
            SegmentTransition._fields,
            transition,
        )

    def propagate_bucket_states(table: pa.Table, starts: np.ndarray) -> pa.Table:
        states = propagate_states(
            SegmentTransition(*_columns_to_numpy(table, SegmentTransition._fields)),
            starts,
            _read_states(table, starts),
            factors,
        )
        return _append_columns(table.select(_BUCKET_KEY), EMA_STATE_COLUMNS, states)

    def compute_bucket_emas(table: pa.Table, starts: np.ndarray) -> pa.Table:
        states = compute_ema_states(
            _columns_to_numpy(table, ["close"])[0],
            starts,
            _read_states(table, starts),
            factors,
        )
        return _append_columns(
            table.drop_columns(list(EMA_STATE_COLUMNS)),
            EMA_STATE_COLUMNS,
            states,
            missing=states[-1] >= NO_PRIOR_CLOSE_GAP,
        )

    bucketed = add_time_bucket(bars)
    key_schema = bucketed.select(*_BUCKET_KEY).schema
    closes = bucketed.select(*_BUCKET_KEY, "timestamp", "close").repartition(
        *_BUCKET_KEY
    )
    transitions = _map_sorted_groups(
        closes,
        _BUCKET_KEY,
        "timestamp",
        compute_bucket_transitions,
        _add_double_fields(key_schema, SegmentTransition._fields),
    )
    transitions = transitions.repartition("symbol")
    if initial_state is None:
        transitions = derive(
            transitions, dict.fromkeys(EMA_STATE_COLUMNS, "CAST(NULL AS DOUBLE)")
        )
    else:
        transitions = transitions.join(
            initial_state.select("symbol", *EMA_STATE_COLUMNS), "symbol", "left"
        ).repartition("symbol")
    bucket_states = _map_sorted_groups(
        transitions,
        ["symbol"],
        "_bucket",
        propagate_bucket_states,
        _add_double_fields(key_schema, EMA_STATE_COLUMNS),
    )
    bars_with_state = bucketed.join(
        bucket_states, list(_BUCKET_KEY), "left"
    ).repartition(*_BUCKET_KEY)
    result = _map_sorted_groups(
        bars_with_state,
        _BUCKET_KEY,
        "timestamp",
        compute_bucket_emas,
        bars_with_state.schema,
    )
    return result.selectExpr(*quote_identifiers([*bars.columns, *EMA_STATE_COLUMNS]))


def _map_sorted_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    func: Callable[[pa.Table, np.ndarray], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Apply ``func`` to batches of complete, sorted groups, passing the start offset of each group.

    There are many small groups, so the overhead of one call per group, as in ``applyInArrow``, would dominate.
    """

    def find_group_starts(table: pa.Table) -> np.ndarray:
        key_changes = [
            pc.not_equal(table[key][1:], table[key][:-1]).to_numpy() for key in keys
        ]
        return np.flatnonzero(np.append(True, np.any(key_changes, axis=0)))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered: list[pa.RecordBatch] = []
        for batch in batches:
            table = pa.Table.from_batches([*buffered, batch.drop_columns("_place")])
            *starts, last_start = find_group_starts(table)
            if starts:
                yield from func(
                    table[:last_start].combine_chunks(), np.array(starts)
                ).to_batches()
            buffered = table[last_start:].to_batches()
        if buffered:
            yield from func(
                pa.Table.from_batches(buffered).combine_chunks(), np.array([0])
            ).to_batches()

    # The window forces Spark to keep each group in one partition. A repartition after a join does not: it is optimised
    # away as redundant, and adaptive query execution may then redistribute the join output.
    grouped = derive(df, _place=f"row_number() {over(keys, order_by)}")
    return grouped.sortWithinPartitions(*keys, order_by).mapInArrow(
        process_partition, schema
    )


def _add_double_fields(schema: StructType, names: Sequence[str]) -> StructType:
    return StructType(
        [*schema.fields, *(StructField(name, DoubleType()) for name in names)]
    )


def _columns_to_numpy(table: pa.Table, names: Sequence[str]) -> np.ndarray:
    return np.array([table[name].to_numpy() for name in names], dtype=float)


def _read_states(table: pa.Table, indices: np.ndarray) -> np.ndarray:
    states = _columns_to_numpy(
        table.select(EMA_STATE_COLUMNS).take(indices), EMA_STATE_COLUMNS
    )
    return np.where(np.isnan(states), np.array(INITIAL_STATE)[:, None], states)


def _append_columns(
    table: pa.Table,
    names: Sequence[str],
    columns: Sequence,
    missing: np.ndarray | None = None,
) -> pa.Table:
    for name, values in zip(names, columns):
        table = table.append_column(name, pa.array(values.astype(float), mask=missing))
    return table
