"""Tests for model holdout accuracy and optimality conditions, regardless of how rows are partitioned."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, NaiveBayes
from pyspark.ml.functions import array_to_vector
from barloom.plans.training import TrainingSet, train_estimators
from barloom.settings import (
    BoostingParams,
    ForestParams,
    SearchSettings,
    TrainSettings,
)
from tests.comparing import as_pandas, values
from tests.market import at, make_df

INPUT_FEATURES = ["signal", "copy", "constant", "noise", "level"]
SETTINGS = TrainSettings(
    forest=ForestParams(20, 5),
    boosting=BoostingParams(4, 3, learning_rate=0.3),
    search=SearchSettings(trials=4, n_estimators=(3, 6)),
)
DESIGN_SCHEMA = "symbol string, row_idx bigint, timestamp timestamp, features array<double>, label int, sample_weight double"
FOLDS_SCHEMA = "symbol string, strategy string, fold int, train_start bigint, test_start bigint, test_end bigint"
REQUESTS_SCHEMA = "symbol string, train_start bigint, train_end bigint, test_end bigint, model string, params string"


def make_synthetic_dataset(num_rows=900):
    """Return features, labels and sample weights, where the label is a noisy function of one feature."""
    rng = np.random.default_rng(5)
    signal, noise, label_noise = rng.normal(size=(3, num_rows))
    features = np.column_stack(
        [signal, signal, np.full(num_rows, 0.1), noise, 1e6 + rng.random(num_rows)]
    )
    return (
        features,
        np.digitize(signal + 0.2 * label_noise, [-0.2, 0.6]) - 1,
        rng.choice([1, 1.4, 2.52], num_rows),
    )


def design(spark, features, labels, weights):
    rows = zip(features.tolist(), labels.tolist(), weights.tolist())
    return make_df(
        spark,
        [("A", row_idx, at(row_idx), *row) for row_idx, row in enumerate(rows)],
        DESIGN_SCHEMA,
    )


@pytest.fixture(params=[1000, 100], ids=["one block", "six blocks"])
def either_way(request, layout):
    layout(training_block_rows=request.param, chunk_rows=128)


def test_spark_ml_classifiers_are_evaluated_on_every_fold_and_saved(spark, folder):
    features, labels, weights = make_synthetic_dataset()
    labels[:100] = 1
    design_df = design(spark, features, labels, weights)
    bounds = [
        ("A", "rolling", 1, 0, 3, 10),
        ("A", "rolling", 2, 0, 103, 110),
        ("A", "rolling", 3, 100, 600, 900),
    ]
    training_set = TrainingSet(
        design_df, INPUT_FEATURES, make_df(spark, bounds, FOLDS_SCHEMA)
    )
    estimators = {
        "tree": DecisionTreeClassifier(weightCol="weight"),
        "bayes": NaiveBayes(modelType="gaussian"),
    }
    predictions = as_pandas(train_estimators(training_set, estimators, folder, purge=3))
    empty_train_fold, single_class_fold, last_fold = (
        predictions[predictions.fold == fold] for fold in (1, 2, 3)
    )
    assert (
        empty_train_fold.y_pred.tolist() == [0] * 14
        and single_class_fold.y_pred.tolist() == [1] * 14
    )
    assert last_fold.y_true.tolist() == 2 * labels[600:].tolist()
    assert (last_fold.y_true == last_fold.y_pred).groupby(
        last_fold.model
    ).mean().min() > 0.75

    saved = (
        spark.read.parquet(f"{folder}/estimator_models")
        .where("model = 'tree' AND fold = 3")
        .first()
    )
    test_df = design_df.where("row_idx >= 600").withColumn(
        "features", array_to_vector("features")
    )
    indices = values(
        PipelineModel.load(saved.model_path).transform(test_df)[
            "timestamp", "prediction"
        ],
        "prediction",
    )
    assert [saved.classes[int(index)] for index in indices] == last_fold[
        last_fold.model == "tree"
    ].y_pred.tolist()
    assert (
        train_estimators(
            training_set._replace(folds=training_set.folds.limit(0)), estimators, folder
        ).count()
        == 0
    )
