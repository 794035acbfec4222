"""A linear model pooled across all instruments, with walk-forward validation on a shared timeline."""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

from barloom.functions import clock
from barloom.functions.sql import derive, named, text_array
from barloom.models.fitted import Fitted, feature_matrix, from_arrow
from barloom.models.fitting import as_json, fit_sets
from barloom.models.stored import StoredDesign, store
from barloom.operators.chunks import add_row_index
from barloom.operators.design import Design, from_pieces
from barloom.operators.labels import build_design_from_bars, input_names, targets
from barloom.settings import LOGISTIC, Layout, ResearchSettings, TrainSettings
from barloom.sources.publishing import publish
from barloom.sources.scratch import materialize, release
from barloom.sources.tables import create_empty_df

_PREDICTION_SCHEMA = "symbol string, timestamp timestamp, fold int, train_rows bigint, y_true int, y_pred int"
# Runs of consecutive rows are hashed to blocks. Longer runs compress better, while more runs balance block sizes.
_RUNS_PER_BLOCK = 16


def train_pooled(
    bars: DataFrame, output_dir: str, settings: ResearchSettings, num_folds: int = 5
) -> DataFrame:
    """Write ``pooled_models`` and ``pooled_predictions`` under ``output_dir``, and return the predictions.

    The distinct bar timestamps are split into ``num_folds`` + 1 equal periods, and each period after the first is a
    test fold. Its model trains on the rows, across all symbols, whose label was known before the period began.
    Splitting each symbol separately would leak one instrument's future data into another's training set.

    The last period is never used for training, so its rows are scored as their features are computed, without being
    materialized.
    """
    spark = bars.sparkSession
    inputs = input_names(settings.features)
    targets_df = targets(bars, settings.features, settings.labels).drop(
        "future_return", "future_log_return"
    )
    targets_df = _with_periods(materialize(targets_df, "targets"), num_folds)
    train_rows, label_counts = _count_fold_rows(targets_df)
    if not train_rows:
        return publish(
            create_empty_df(spark, _PREDICTION_SCHEMA),
            f"{output_dir}/pooled_predictions",
        )

    earlier = targets_df.filter(f"fold < {max(train_rows)}")
    last = targets_df.filter(f"fold = {max(train_rows)}")
    design, blocks = _stage_design(
        build_design_from_bars(bars, earlier, settings.features, staged=True),
        label_counts,
    )
    models = _fit_folds(design, train_rows, blocks, settings.training).withColumn(
        "inputs", text_array(inputs)
    )
    saved_models = publish(models, f"{output_dir}/pooled_models").toArrow()
    fitted = dict(
        zip(saved_models["fold"].to_pylist(), map(from_arrow, saved_models["fitted"]))
    )
    earlier_predictions = materialize(
        _predict_rows(design.pieces, fitted, train_rows), "predictions"
    )
    release(design.pieces)
    last_predictions = _predict_rows(
        build_design_from_bars(bars, last, settings.features).matrix(),
        fitted,
        train_rows,
    )
    return publish(
        earlier_predictions.union(last_predictions), f"{output_dir}/pooled_predictions"
    )


def _stage_design(
    design: Design, label_counts: Mapping[int, int]
) -> tuple[StoredDesign, dict[int, int]]:
    """Materialize the design matrix and return it with the block count for each ``known_in`` period.

    Rows from all symbols are hashed into their period's blocks, so each fold trains on a prefix of the blocks.
    """
    block_size = Layout.of(design.rows.sparkSession).training_block_rows
    blocks = {period: -(-count // block_size) for period, count in label_counts.items()}
    run_hash = f"xxhash64(symbol, row_idx div {-(-block_size // _RUNS_PER_BLOCK)})"
    offsets = zip(blocks.items(), accumulate(blocks.values(), initial=0))
    cases = " ".join(
        f"WHEN {period} THEN {offset} + pmod({run_hash}, {count})"
        for (period, count), offset in offsets
    )
    return (
        store(
            design,
            "''",
            f"CASE known_in {cases} END",
            "xxhash64(symbol, timestamp)",
            ["symbol", "fold"],
        ),
        blocks,
    )


def _fit_folds(
    design: StoredDesign,
    train_rows: Mapping[int, int],
    blocks: Mapping[int, int],
    settings: TrainSettings,
) -> DataFrame:
    """Fit one logistic model per fold and return the ``fold`` and ``fitted`` columns."""
    train_blocks = {
        fold: sum(count for period, count in blocks.items() if period < fold)
        for fold in train_rows
    }
    structs = ", ".join(
        f"struct('{fold}', {count}L, {train_blocks[fold]}L)"
        for fold, count in train_rows.items()
    )
    sets = design.pieces.sparkSession.range(1).selectExpr(
        f"inline(array({structs})) AS (set_id, train_rows, blocks)"
    )
    sets = derive(
        sets,
        series="''",
        first_block="0L",
        train_start="bigint(NULL)",
        train_end="bigint(NULL)",
    )
    requests = derive(
        sets,
        fit_id="set_id",
        model=f"'{LOGISTIC}'",
        params=f"'{as_json(settings.logistic)}'",
    )
    return fit_sets(design, requests, settings.seed).selectExpr(
        "int(fit_id) AS fold", "fitted"
    )


def _with_periods(targets_df: DataFrame, num_folds: int) -> DataFrame:
    """Add ``fold``, the period in which a row is tested, and ``known_in``, the period in which its label is known."""
    starts = _compute_period_starts(targets_df, num_folds + 1)

    def build_period_expr(timestamp_col: str) -> str:
        return " + ".join(
            [
                "0",
                *(f"int(unix_micros({timestamp_col}) >= {start})" for start in starts),
            ]
        )

    return derive(
        targets_df,
        fold=build_period_expr("timestamp"),
        known_in=build_period_expr("known_at"),
    )


def _compute_period_starts(targets_df: DataFrame, num_periods: int) -> list[int]:
    """Return the start, in epoch microseconds, of each period after the first.

    An empty period has the same start as the next one. Yearly counts locate the year of each boundary, so timestamps
    only need to be ranked within their year.
    """
    timestamps = derive(
        targets_df.select("timestamp").distinct(),
        year=f"year({clock.utc_date('timestamp')})",
    )
    yearly_counts = dict(sorted(timestamps.groupBy("year").count().collect()))
    *year_offsets, total = accumulate(yearly_counts.values(), initial=0)
    boundary_keys = []
    for period in range(1, num_periods):
        if (rank := (period * total + num_periods - 1) // num_periods) < total:
            year_idx = bisect_right(year_offsets, rank) - 1
            boundary_keys.append(
                (list(yearly_counts)[year_idx], rank - year_offsets[year_idx])
            )

    is_start = " OR ".join(
        [
            "false",
            *(
                f"(year = {year} AND row_idx = {row_idx})"
                for year, row_idx in boundary_keys
            ),
        ]
    )
    bounds = (
        add_row_index(timestamps, ["year"])
        .filter(is_start)
        .selectExpr("year", "row_idx", "unix_micros(timestamp)")
    )
    starts = {(year, row_idx): start for year, row_idx, start in bounds.collect()}
    return [starts[key] for key in boundary_keys]


def _count_fold_rows(targets_df: DataFrame) -> tuple[dict[int, int], dict[int, int]]:
    """Return training row counts by fold and label counts by ``known_in`` period.

    Only folds with both training and test rows are included.
    """
    counts = (
        targets_df.groupBy("fold", "known_in").agg(*named(rows="count(*)")).collect()
    )
    test_folds = sorted({row.fold for row in counts})
    train_rows = {
        fold: sum(row.rows for row in counts if row.known_in < fold)
        for fold in test_folds
    }
    label_counts = sum((Counter({row.known_in: row.rows}) for row in counts), Counter())
    return {fold: count for fold, count in train_rows.items() if count}, dict(
        sorted(label_counts.items())
    )


def _predict_rows(
    design: DataFrame, models: Mapping[int, Fitted], train_rows: Mapping[int, int]
) -> DataFrame:
    """Score plain rows, or rows serialized in a ``piece`` column, without a shuffle.

    The per-fold linear models are small enough to ship in the task closure.
    """
    is_serialized = "piece" in design.columns

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if is_serialized:
            tables = (
                from_pieces([piece])
                for serialized_batch in batches
                for piece in serialized_batch["piece"]
            )
            batches = (
                record_batch for table in tables for record_batch in table.to_batches()
            )
        for batch in batches:
            for fold, model in models.items():
                if len(rows := batch.filter(batch["fold"].to_numpy() == fold)):
                    columns = {
                        name: rows[name] for name in ("symbol", "timestamp", "fold")
                    }
                    columns |= {
                        "train_rows": pa.repeat(train_rows[fold], len(rows)),
                        "y_true": rows["label"],
                    }
                    yield pa.record_batch(
                        columns | {"y_pred": model.predict(feature_matrix(rows))}
                    )

    return design.mapInArrow(score_batches, _PREDICTION_SCHEMA)
