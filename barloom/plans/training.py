"""Jobs that train the classifiers and persist their models and predictions."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from itertools import accumulate
from typing import NamedTuple

from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from barloom.functions.sql import derive, named
from barloom.models import tuning
from barloom.models.estimators import fit_and_predict
from barloom.models.fitting import as_json, fit_models
from barloom.models.scoring import predict_ranges
from barloom.models.stored import AnyDesign, StoredDesign, store_series
from barloom.operators.design import Design
from barloom.operators.evaluation import RUN_FOLD_KEY, classification_scores
from barloom.operators.folds import purged, walk_forward_folds, with_test_period
from barloom.operators.labels import (
    build_design_matrix,
    build_design_from_bars,
    input_names,
    targets,
)
from barloom.operators.partitioning import join_per_series
from barloom.operators.quality import summarise_stored_bars
from barloom.schema import BAR_KEY, RUN_KEY
from barloom.settings import BOOSTING, Layout, ResearchSettings, TrainSettings
from barloom.sources.publishing import (
    FEATURE_OPTIONS,
    MODEL_OPTIONS,
    publish,
    publish_csv,
    publish_in_parts,
)
from barloom.sources.scratch import job_scratch, materialize

# Approximate number of symbols sampled per batch to choose batch boundaries. Sampling is weighted by series length.
_DRAWS_PER_BATCH = 64


class TrainingSet(NamedTuple):
    """A design matrix, its feature names, and its walk-forward folds."""

    design: AnyDesign
    inputs: Sequence[str]
    folds: DataFrame


class Training(NamedTuple):
    """The output tables of ``train``. ``best_params`` is ``None`` if tuning was disabled."""

    predictions: DataFrame
    fold_scores: DataFrame
    fold_models: DataFrame
    final_models: DataFrame
    best_params: DataFrame | None


def modelled_bars(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Filter bars to instruments that can have a fold: ``test_splits > 0`` and more bars than a training window."""
    summary = summarise_stored_bars(bars).join(
        instruments.filter("test_splits > 0"), "symbol"
    )
    eligible_symbols = summary.filter(
        "stored_bars > least(rolling_window, expanding_window)"
    ).select("symbol")
    return materialize(
        join_per_series(bars, eligible_symbols, "left_semi"), "modelled-bars"
    )


def prepare_from_bars(
    bars: DataFrame, instruments: DataFrame, settings: ResearchSettings
) -> TrainingSet:
    """Build a training set from bars. The design matrix includes each series' latest rows, whose label is null."""
    bars = modelled_bars(bars, instruments)
    inputs = input_names(settings.features)
    targets_df, folds = _build_targets_and_folds(bars, instruments, settings)
    return TrainingSet(
        build_design_from_bars(bars, targets_df, settings.features),
        inputs,
        materialize(folds, "folds"),
    )


def prepare_first_folds(
    bars: DataFrame, instruments: DataFrame, settings: ResearchSettings
) -> TrainingSet:
    """Like ``prepare_from_bars``, but keep only the first folds, with their test periods and training rows.

    Folds are computed from the full series. Features never look ahead, so bars after the training rows are skipped.
    """
    bars = modelled_bars(bars, instruments)
    targets_df, folds = _build_targets_and_folds(bars, instruments, settings)
    folds = materialize(with_test_period(folds.filter("fold = 1"), targets_df), "folds")
    cutoffs = folds.groupBy("symbol").agg(*named(_until="max(first_test)"))

    def filter_training_rows(df: DataFrame) -> DataFrame:
        return materialize(
            join_per_series(df, cutoffs).filter("timestamp < _until").drop("_until"),
            "training-rows",
        )

    design = build_design_from_bars(
        filter_training_rows(bars), filter_training_rows(targets_df), settings.features
    )
    return TrainingSet(design, input_names(settings.features), folds)


def prepare_from_labelled(
    labelled_df: DataFrame,
    instruments: DataFrame,
    inputs: Sequence[str],
    settings: TrainSettings,
) -> TrainingSet:
    """Build a training set from the series with folds in a stored labelled table, using ``inputs`` as features."""
    folds = materialize(
        walk_forward_folds(labelled_df, instruments, settings.strategies), "folds"
    )
    eligible_df = join_per_series(
        labelled_df, folds.select("symbol").distinct(), "left_semi"
    )
    return TrainingSet(build_design_matrix(eligible_df, inputs), inputs, folds)


def materialize_training_set(data: TrainingSet) -> TrainingSet:
    """Materialize the design matrix once for the built-in models, so that downstream steps do not each store it."""
    return data._replace(design=store_series(data.design))


def run_in_batches(
    data: TrainingSet, output_dir: str, job: Callable[[TrainingSet, str], object]
) -> None:
    """Run ``job`` on one batch of series at a time, combining the output tables under ``output_dir``.

    The job must process each series independently and publish its tables to the directory it is given. Each batch is
    materialized before the job and released afterwards, so scratch disk usage scales with the core count and the
    longest series, not the number of series.
    """
    spark = data.folds.sparkSession

    def run_batch(batch: TrainingSet, batch_dir: str) -> None:
        with job_scratch(spark):
            job(materialize_training_set(batch), batch_dir)

    publish_in_parts(
        spark,
        output_dir,
        [partial(run_batch, batch) for batch in _split_into_batches(data)],
    )


def tune(data: TrainingSet, output_dir: str, settings: TrainSettings) -> DataFrame:
    """Tune the boosting hyperparameters, write ``trials`` and ``best_params``, and return ``best_params``."""
    with job_scratch(data.folds.sparkSession):
        trials = publish(
            tuning.run_trials(data.design, data.folds, data.inputs, settings),
            f"{output_dir}/trials",
        )
    return publish(tuning.best_trials(trials), f"{output_dir}/best_params")


def fit_folds(data: TrainingSet, output_dir: str, settings: TrainSettings) -> DataFrame:
    """Fit every model on every fold's training rows, then write and return ``fold_models``."""
    return _fit(
        data, purged(data.folds, settings.purge), f"{output_dir}/fold_models", settings
    )


def predict_folds(
    data: TrainingSet, fold_models: DataFrame, output_dir: str
) -> DataFrame:
    """Score each fold's test rows with that fold's models, then write and return ``predictions``."""
    return publish(
        predict_ranges(data.design, fold_models, ["model", "strategy", "fold"]),
        f"{output_dir}/predictions",
    )


def refit(data: TrainingSet, output_dir: str, settings: TrainSettings) -> DataFrame:
    """Fit every model on all labelled rows of each symbol with a fold, then write and return ``final_models``."""
    return _fit(
        data,
        _get_full_series_ranges(data.folds, "symbol"),
        f"{output_dir}/final_models",
        settings,
    )


def refit_tuned(
    data: TrainingSet, output_dir: str, settings: TrainSettings
) -> DataFrame:
    """Like ``refit``, but per strategy, using the best boosting hyperparameters from that strategy's ``trials``."""
    data, ranges = materialize_training_set(data), _get_full_series_ranges(
        data.folds, "symbol", "strategy"
    )
    return _fit(
        data,
        ranges,
        f"{output_dir}/final_models",
        settings,
        _tune_if_enabled(data, output_dir, settings),
    )


def predict_latest_signals(
    data: TrainingSet, final_models: DataFrame, horizon: int
) -> DataFrame:
    """Return the final models' predictions for the latest, still unlabelled rows, along with model metadata."""
    models = derive(final_models, train_rows="train_end")
    tags = [
        name
        for name in ("model", "strategy", "train_rows", "trials", "params")
        if name in models.columns
    ]
    return predict_ranges(
        data.design, models, tags, "train_end", f"train_end + {horizon}"
    ).drop("row_idx", "y_true")


def train(
    data: TrainingSet, output_dir: str, settings: TrainSettings = TrainSettings()
) -> Training:
    """Tune, fit and test on every fold, and refit on all labelled rows for each strategy.

    All models are written to the ``models`` table, where final models have a null ``fold``.
    """

    def train_batch(batch: TrainingSet, batch_dir: str) -> None:
        full_ranges = _get_full_series_ranges(batch.folds, "symbol", "strategy")
        ranges = purged(batch.folds, settings.purge).unionByName(
            full_ranges, allowMissingColumns=True
        )
        fitted = _fit(
            batch,
            ranges,
            f"{batch_dir}/models",
            settings,
            _tune_if_enabled(batch, batch_dir, settings),
        )
        predict_folds(batch, fitted.filter("fold IS NOT NULL"), batch_dir)

    def read_output(table: str) -> DataFrame:
        return data.folds.sparkSession.read.parquet(f"{output_dir}/{table}")

    run_in_batches(data, output_dir, train_batch)
    models = read_output("models")
    predictions = read_output("predictions")
    fold_models = models.filter("fold IS NOT NULL")
    best_params = read_output("best_params") if _is_tuning_enabled(settings) else None
    fold_scores = publish_csv(
        classification_scores(predictions), f"{output_dir}/fold_scores"
    )
    return Training(
        predictions,
        fold_scores,
        fold_models,
        models.filter("fold IS NULL"),
        best_params,
    )


def train_estimators(
    data: TrainingSet,
    estimators: Mapping[str, Estimator],
    output_dir: str,
    purge: int = 0,
) -> DataFrame:
    """Fit and test Spark ML classifiers, keyed by name, on the same folds and weights as the built-in models.

    Writes and returns ``estimator_predictions``. The ``estimator_models`` table records each fold's model path and
    the ``classes`` that its predictions index into. ``data`` must not have gone through ``materialize_training_set``.
    """
    model_dir = f"{output_dir}/estimators/{uuid.uuid4().hex}"
    metadata_cols = ("classes", "model_path")
    design = data.design
    if isinstance(design, Design):
        design = materialize(design.matrix(), "design", **FEATURE_OPTIONS)
    predictions = fit_and_predict(
        design, purged(data.folds, purge), estimators, model_dir
    )
    publish(
        predictions.select(*RUN_FOLD_KEY, *metadata_cols).distinct(),
        f"{output_dir}/estimator_models",
    )
    return publish(
        predictions.drop(*metadata_cols), f"{output_dir}/estimator_predictions"
    )


def _build_targets_and_folds(
    bars: DataFrame, instruments: DataFrame, settings: ResearchSettings
) -> tuple[DataFrame, DataFrame]:
    df = targets(bars, settings.features, settings.labels, pending=True)
    df = materialize(
        df.select(*BAR_KEY, "row_idx", "label", "sample_weight"), "targets"
    )
    return df, walk_forward_folds(
        df.filter("label IS NOT NULL"), instruments, settings.training.strategies
    )


def _split_into_batches(data: TrainingSet) -> list[TrainingSet]:
    """Split the training set by symbol range, which allows data skipping. An already materialized set is not split."""
    if isinstance(data.design, StoredDesign) or not (
        boundaries := _get_batch_boundaries(data.folds)
    ):
        return [data]
    design = Design.of(data.design)
    symbol = col("symbol")
    inner_filters = [
        (symbol >= lower) & (symbol < upper)
        for lower, upper in zip(boundaries, boundaries[1:])
    ]
    filters = [symbol < boundaries[0], *inner_filters, symbol >= boundaries[-1]]
    return [
        TrainingSet(
            design.of_series(predicate), data.inputs, data.folds.filter(predicate)
        )
        for predicate in filters
    ]


def _get_batch_boundaries(folds: DataFrame) -> list[str]:
    """Return the starting symbol of each batch after the first, chosen to balance row counts across batches."""
    spark = folds.sparkSession
    max_batch_rows = (
        Layout.of(spark).training_rows_per_core * spark.sparkContext.defaultParallelism
    )
    interval = -(-max_batch_rows // _DRAWS_PER_BATCH)
    weight_expr = f"(max(labelled_rows) + pmod(xxhash64(symbol), {interval})) div {interval} * {interval}"
    sample = dict(
        sorted(
            folds.groupBy("symbol")
            .agg(*named(_rows=weight_expr))
            .filter("_rows > 0")
            .collect()
        )
    )
    total_rows = sum(sample.values())
    batch_starts = {}
    num_batches = -(-total_rows // max_batch_rows)
    for (symbol, row_count), offset in zip(
        sample.items(), accumulate(sample.values(), initial=0)
    ):
        batch_starts.setdefault(
            (offset + row_count // 2) * num_batches // total_rows, symbol
        )
    return list(batch_starts.values())[1:]


def _is_tuning_enabled(settings: TrainSettings) -> bool:
    return bool(settings.search) and BOOSTING in settings.models


def _tune_if_enabled(
    data: TrainingSet, output_dir: str, settings: TrainSettings
) -> DataFrame | None:
    return tune(data, output_dir, settings) if _is_tuning_enabled(settings) else None


def _get_full_series_ranges(folds: DataFrame, *keys: str) -> DataFrame:
    return folds.selectExpr(
        *keys, "0L AS train_start", "labelled_rows AS train_end"
    ).distinct()


def _fit(
    data: TrainingSet,
    ranges: DataFrame,
    path: str,
    settings: TrainSettings,
    best_params: DataFrame | None = None,
) -> DataFrame:
    """Fit each model on each range and write the models. Boosting models use ``best_params`` if given."""
    models = ", ".join(
        f"'{model}', '{as_json(settings.params(model))}'" for model in settings.models
    )
    requests = ranges.selectExpr("*", f"explode(map({models})) AS (model, params)")
    if best_params is not None:
        tuned = derive(best_params, model=f"'{BOOSTING}'").selectExpr(
            *RUN_KEY, "int(trials) AS trials", "params AS _best"
        )
        requests = derive(
            requests.join(tuned, list(RUN_KEY), "left"),
            params="coalesce(_best, params)",
        ).drop("_best")
    with job_scratch(ranges.sparkSession):
        return publish(
            fit_models(data.design, requests, data.inputs, settings.seed),
            path,
            options=MODEL_OPTIONS,
        )
