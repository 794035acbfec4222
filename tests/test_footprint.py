"""Tests for shuffle and storage footprint. Features are 30 times the size of their bars, so every copy is costly."""

import re
import time
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.functions import col, expr
from barloom.operators.folds import walk_forward_folds
from barloom.operators.labels import build_design_from_bars
from barloom.plans import training
from barloom.queries import labels
from barloom.settings import ResearchSettings
from barloom.sources.publishing import publish, publish_in_parts
from barloom.sources.tables import read_table
from tests.comparing import assert_same_rows, values
from tests.market import make_df, make_instrument, random_walk, stop, write_tables
from tests.test_features import SMALL_FEATURE_SETTINGS
from tests.test_models import INPUT_FEATURES, SETTINGS, design, make_synthetic_dataset


class Write(NamedTuple):
    columns: set[str]
    shuffled: set[str]


@pytest.fixture(scope="module")
def market(tmp_path_factory):
    instruments = [make_instrument("A", rolling_window=150, expanding_window=120)]
    bars = random_walk("A", 500, 1)
    return write_tables(
        tmp_path_factory.mktemp("market"), {"bars": bars, "instruments": instruments}
    )


@pytest.fixture
def writes(monkeypatch, capsys):
    """Record the output columns and shuffled columns of each table written during a test."""
    recorded_writes = []

    def make_spy(original_write):
        def spy_write(writer, *args, **options):
            writer._df.explain("formatted")
            inputs = re.findall(
                r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
            )
            recorded_writes.append(
                Write(
                    set(writer._df.columns),
                    set(re.findall(r"(\w+)#", " ".join(inputs))),
                )
            )
            return original_write(writer, *args, **options)

        return spy_write

    for name in ("parquet", "save", "saveAsTable"):
        monkeypatch.setattr(
            DataFrameWriter, name, make_spy(getattr(DataFrameWriter, name))
        )
    return recorded_writes


def count_feature_writes_and_shuffles(writes):
    """Return the number of writes that store features in any form and the number that shuffle them."""
    assert any(write.shuffled for write in writes)
    feature_cols = {"features", "piece", "return_lag_1"}
    return sum(bool(feature_cols & write.columns) for write in writes), sum(
        bool(feature_cols & write.shuffled) for write in writes
    )


def get_shuffle_columns_per_feature_write(writes):
    """Return the shuffled columns of each feature table write. Shuffle files stay on disk until the write ends."""
    assert any(write.shuffled for write in writes)
    return [write.shuffled for write in writes if "return_lag_1" in write.columns]


def list_checkpoint_tables(spark):
    return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("barloom-*/*"))


def test_publish_cleans_up_shuffle_files(spark, folder):
    def list_shuffle_files():
        local_dir = Path(spark.sparkContext._temp_dir).parents[1]
        return {
            file
            for file in local_dir.glob("blockmgr-*/*/shuffle_*.index")
            if matches_partition_count(file)
        }

    def matches_partition_count(index_file):
        try:
            return index_file.stat().st_size == 8 * (num_partitions + 1)
        except FileNotFoundError:
            return False

    num_partitions = 23
    existing_files = list_shuffle_files()
    publish(spark.range(1000).repartition(num_partitions, "id"), folder)
    deadline = time.monotonic() + 5
    while list_shuffle_files() - existing_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - existing_files


def test_prepare_from_labelled_excludes_series_without_folds(spark):
    df = (
        design(spark, *make_synthetic_dataset())
        .drop("symbol")
        .selectExpr("*", "explode(array('A', 'B')) AS symbol", "1D AS close")
    )
    instruments = make_df(
        spark,
        [make_instrument("A", rolling_window=500), make_instrument("B", test_splits=0)],
        "instruments",
    )
    training_set = training.prepare_from_labelled(df, instruments, ["close"], SETTINGS)
    assert values(training_set.design, "symbol", "row_idx") == [
        ("A", i) for i in range(900)
    ]


def test_publish_lists_output_directories_once(spark, folder, monkeypatch):
    loaded_paths = []
    original_load = DataFrameReader.load

    def spy_load(reader, path, *args, **options):
        loaded_paths.append(path)
        return original_load(reader, path, *args, **options)

    monkeypatch.setattr(DataFrameReader, "load", spy_load)
    assert (
        publish(
            spark.range(6).selectExpr("id", "id % 3 AS part"),
            folder,
            ["part"],
            format="csv",
        ).count()
        == 6
    )
    assert loaded_paths == [folder]


def test_feature_scaling_does_not_store_or_shuffle_features(
    spark, market, folder, configure, writes
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    assert (
        publish(labels.fold_feature_scaling(spark, market), folder).count() >= 2 * 220
    )
    assert count_feature_writes_and_shuffles(writes) == (0, 0)


def test_publish_in_parts_overwrites_only_after_all_parts_succeed(spark, folder):
    def make_part_writer(start):
        return lambda output_dir: publish(
            spark.range(start, start + 2), f"{output_dir}/numbers"
        )

    publish_in_parts(spark, folder, [make_part_writer(0)])
    with pytest.raises(RuntimeError, match="stopped on purpose"):
        publish_in_parts(spark, folder, [make_part_writer(10), stop])
    assert values(spark.read.parquet(f"{folder}/numbers"), "id", order="id") == [0, 1]
    publish_in_parts(spark, folder, [make_part_writer(20), make_part_writer(30)])
    assert values(spark.read.parquet(f"{folder}/numbers"), "id", order="id") == [
        20,
        21,
        30,
        31,
    ]


def test_batches_are_bounded_and_contain_each_series_once(spark, layout):
    series = spark.range(2000).selectExpr(
        "string(id) AS symbol", "IF(id = 7, 50000, 400) AS labelled_rows"
    )
    layout(training_rows_per_core=200_000 // spark.sparkContext.defaultParallelism)
    batches = [
        batch.folds.collect()
        for batch in training._split_into_batches(
            training.TrainingSet(series, INPUT_FEATURES, series)
        )
    ]
    assert sorted(row for batch in batches for row in batch) == sorted(series.collect())
    assert max(sum(row.labelled_rows for row in batch) for batch in batches) < 300_000


def test_design_matrix_pushes_series_filter_down_to_bars(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "tables", {"bars": random_walk("A", 90, 1) + random_walk("B", 90, 2)}
    )
    bars = read_table(spark, data_dir, "bars")
    targets = bars.selectExpr(
        "symbol", "timestamp", "volume AS row_idx", "1 AS label", "1D AS sample_weight"
    )
    guarded_bars = bars.withColumn(
        "close", expr("IF(symbol = 'A', close, raise_error('another series was read'))")
    )
    result = (
        build_design_from_bars(guarded_bars, targets, SMALL_FEATURE_SETTINGS)
        .of_series(col("symbol") < "B")
        .matrix()
    )
    assert_same_rows(
        result,
        build_design_from_bars(bars, targets, SMALL_FEATURE_SETTINGS)
        .matrix()
        .filter("symbol = 'A'"),
    )


def test_design_matrix_stores_only_returned_target_columns(spark, market, writes):
    output_cols = set(labels.design_matrix(spark, market).columns)
    assert [write.columns for write in writes if "label" in write.columns] == [
        output_cols - {"features"}
    ]
