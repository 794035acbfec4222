"""Walk-forward evaluation of any Spark ML classifier, for models other than the three built-in ones.

Each fold runs its own distributed fit, so unlike the built-in models this is only suitable for a few long series.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, get, lit

from barloom.functions.sql import derive, double
from barloom.operators.partitioning import join_per_series, repartition_across_cores
from barloom.session import run_concurrently
from barloom.sources.publishing import FEATURE_OPTIONS, publish
from barloom.sources.scratch import cached, ensure_checkpoint_folder, new_scratch_path
from barloom.sources.tables import create_empty_df

# Consecutive rows of a long series that are stored together; about 20 MB.
_ROWS_PER_PARTITION = 12_000
_PREDICTION_SCHEMA = (
    "symbol string, model string, strategy string, fold int, row_idx bigint, timestamp timestamp, "
    "y_true int, y_pred int, classes array<int>, model_path string"
)


def fit_and_predict(
    design_df: DataFrame,
    folds_df: DataFrame,
    estimators: Mapping[str, Estimator],
    model_dir: str,
) -> DataFrame:
    """Fit each named estimator on each of the ``purged`` folds and predict the fold's test rows.

    An estimator receives a ``features`` vector, a ``label`` that is a zero-based index into the fold's ``classes``, and
    a class-balanced ``weight``, and must add ``prediction``. Each fit is saved as a ``PipelineModel`` at a
    ``model_path`` under ``model_dir``, which must be new. A fold with fewer than two classes skips fitting and has a
    null path.
    """
    spark = design_df.sparkSession
    if not estimators or folds_df.isEmpty():
        return create_empty_df(spark, _PREDICTION_SCHEMA)
    ensure_checkpoint_folder(spark)
    staged_df = _stage_by_symbol(design_df, folds_df)
    predictions_path = new_scratch_path(spark, "predictions")

    def run_fold(fold_idx: int, fold: Row) -> None:
        classes, train_df = _index_labels(
            _filter_row_range(staged_df, fold.symbol, fold.train_start, fold.train_end)
        )
        test_df = _vectorize_features(
            _filter_row_range(staged_df, fold.symbol, fold.test_start, fold.test_end)
        )
        test_df = test_df.withColumnRenamed("label", "y_true").drop("sample_weight")
        with cached(_vectorize_features(train_df)) as cached_train_df:
            for estimator_idx, (model_name, estimator) in enumerate(estimators.items()):
                if len(classes) == 1:
                    model_path, scored_df = None, test_df.withColumn(
                        "prediction", lit(0)
                    )
                else:
                    # Fitting passes parameters to the estimator's JVM object, so each concurrent fit needs a copy.
                    model = Pipeline(stages=[estimator.copy()]).fit(cached_train_df)
                    model_path, scored_df = (
                        f"{model_dir}/{fold_idx}-{estimator_idx}",
                        model.transform(test_df),
                    )
                    model.save(model_path)
                _format_predictions(
                    scored_df, model_name, fold, classes, model_path
                ).write.parquet(f"{predictions_path}/{fold_idx}-{estimator_idx}")

    run_concurrently(
        spark,
        (
            partial(run_fold, *indexed_fold)
            for indexed_fold in enumerate(folds_df.toLocalIterator())
        ),
    )
    return (
        spark.read.schema(_PREDICTION_SCHEMA)
        .option("recursiveFileLookup", "true")
        .parquet(predictions_path)
    )


def _stage_by_symbol(design_df: DataFrame, symbols_df: DataFrame) -> DataFrame:
    """Stage the given symbols' rows partitioned by symbol, so that partition pruning spares each fit a full scan."""
    selected_df = join_per_series(
        design_df, symbols_df.select("symbol").distinct(), "left_semi", spread="row_idx"
    )
    partitioned_df = repartition_across_cores(
        derive(selected_df, _part=f"row_idx div {_ROWS_PER_PARTITION}"),
        "symbol",
        "_part",
    ).drop("_part")
    path = new_scratch_path(design_df.sparkSession, "long-series")
    return publish(
        partitioned_df.sortWithinPartitions("symbol", "row_idx"),
        path,
        ("symbol",),
        FEATURE_OPTIONS,
    )


def _filter_row_range(df: DataFrame, symbol: str, start: int, end: int) -> DataFrame:
    return df.filter((df.symbol == symbol) & df.row_idx.between(start, end - 1))


def _index_labels(df: DataFrame) -> tuple[list[int], DataFrame]:
    """Return a design matrix's classes and its rows as ``features``, zero-based ``label`` and balanced ``weight``.

    For empty input, the only class is neutral.
    """

    def build_case_expr(values: Iterable[object]) -> str:
        return f"CASE label {' '.join(f'WHEN {label} THEN {value}' for label, value in zip(counts, values))} END"

    counts = dict(sorted(df.groupBy("label").count().collect())) or {0: 1}
    class_weight_expr = build_case_expr(
        double(sum(counts.values()) / (len(counts) * count))
        for count in counts.values()
    )
    label_expr = f"{build_case_expr(range(len(counts)))} AS label"
    return list(counts), df.selectExpr(
        "features", label_expr, f"sample_weight * {class_weight_expr} AS weight"
    )


def _vectorize_features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector("features"))


def _format_predictions(
    scored_df: DataFrame,
    model_name: str,
    fold: Row,
    classes: list[int],
    model_path: str | None,
) -> DataFrame:
    return scored_df.select(
        "symbol",
        lit(model_name).alias("model"),
        lit(fold.strategy).alias("strategy"),
        lit(fold.fold).alias("fold"),
        "row_idx",
        "timestamp",
        "y_true",
        get(lit(classes), col("prediction").cast("int")).alias("y_pred"),
        lit(classes).alias("classes"),
        lit(model_path).cast("string").alias("model_path"),
    )
