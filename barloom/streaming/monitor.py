"""Model performance monitoring over a stream of predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from barloom.functions import scores
from barloom.functions.sql import derive, double, named
from barloom.operators.curves import CURVE_STATE, equity_curve
from barloom.operators.evaluation import predictions_to_positions
from barloom.schema import RUN_KEY
from barloom.settings import EvaluationSettings
from barloom.sources.scratch import new_scratch_path
from barloom.sources.store import Table
from barloom.streaming.job import LiveJob

_STATUS_SCHEMA = (
    "symbol string, model string, strategy string, samples bigint, accuracy double, last_timestamp timestamp, "
    "position int, equity double, drawdown double, max_drawdown double, "
    "_hits bigint, _log double, _flips bigint, _high double, _low double"
)


def monitor_equity(
    returns: DataFrame,
    output_dir: str,
    settings: EvaluationSettings = EvaluationSettings(),
) -> LiveJob:
    """Incrementally update each run's accuracy, equity and drawdown in the ``status`` table.

    ``returns`` holds each bar's ``future_return``. A run's predictions must arrive in timestamp order across batches.
    """
    status = Table(
        returns.sparkSession, f"{output_dir}/status", _STATUS_SCHEMA, keys=RUN_KEY
    )
    returns_table = Table(
        status.spark,
        new_scratch_path(status.spark, "returns"),
        returns.schema,
        dated_by="timestamp",
    )
    returns_table.append(returns)

    def process_batch(predictions: DataFrame, version: int) -> None:
        previous_status = status.snapshot(before=version)
        positions = predictions_to_positions(
            predictions, returns_table.around(predictions)
        )
        curve = equity_curve(
            positions, RUN_KEY, double(settings.cost), opening=previous_status
        )
        latest_exprs = {
            name: f"max_by({name}, timestamp)"
            for name in ("equity", "drawdown", *CURVE_STATE)
        }
        batch_metrics = curve.groupBy(*RUN_KEY).agg(
            *named(
                latest_exprs,
                samples="count(*)",
                last_timestamp="max(timestamp)",
                max_drawdown=scores.MAX_DRAWDOWN,
                _hits="count_if(y_true = y_pred)",
            )
        )
        previous_totals = previous_status.selectExpr(
            *RUN_KEY, "struct(samples, _hits, max_drawdown) AS _before"
        )
        totals = derive(
            batch_metrics.join(previous_totals, list(RUN_KEY), "left"),
            {
                name: f"{name} + coalesce(_before.{name}, 0)"
                for name in ("samples", "_hits")
            },
            max_drawdown="least(max_drawdown, _before.max_drawdown)",
        )
        status.append(
            derive(totals, accuracy="_hits / samples").select(*previous_status.columns),
            version,
        )

    def read_status() -> DataFrame:
        df = status.read()
        return df.select(*(name for name in df.columns if not name.startswith("_")))

    return LiveJob(output_dir, process_batch, read_status)
