"""Tests for table publishing and versioning, the scratch directory and settings validation."""

from itertools import count
from pathlib import Path
from types import SimpleNamespace

import pytest

from barloom import settings
from barloom.sources import filesystem
from barloom.sources.publishing import TableTransaction, is_published, publish_csv
from barloom.sources.scratch import job_scratch, materialize, get_checkpoint_root
from tests.comparing import values
from tests.market import make_df, stop

SCHEMA = "key int, value string"


def read_values(table, before=None):
    return values(table.read(before), "value", order="key")


def test_publish_replaces_table_and_archives_previous_version(spark, folder):
    path = f"{folder}/report"
    initial_df = publish_csv(make_df(spark, [(1, "a"), (2, "b")], SCHEMA), path)
    with pytest.raises(Exception, match="stopped on purpose"):
        publish_csv(
            initial_df.selectExpr(
                "key", "string(raise_error('stopped on purpose')) AS value"
            ),
            path,
        )
    publish_csv(initial_df.filter("key = 2"), path)

    def read_csv_rows(root):
        return sorted(
            line
            for file in Path(root).rglob("*.csv")
            for line in file.read_text().splitlines()[1:]
        )

    assert read_csv_rows(path) == ["2,b"] and read_csv_rows(f"{folder}/_history") == [
        "1,a",
        "2,b",
    ]


@pytest.mark.parametrize("moves", range(8))
def test_commit_interrupted_at_any_file_move_rolls_back_or_forward(
    spark, folder, monkeypatch, moves
):
    def commit_update(rows, superseded_paths):
        transaction = TableTransaction(spark, folder, "parts")
        transaction.stage(make_df(spark, rows, SCHEMA).coalesce(1), "parts", ["key"])
        transaction.stage(make_df(spark, rows[:1], SCHEMA).coalesce(1), "note")
        transaction.commit(superseded_paths)

    commit_update([(1, "old"), (2, "kept")], [])
    attempts, original_move = count(), filesystem.move
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped on purpose"
    ):
        patch.setattr(
            filesystem,
            "move",
            lambda *args: (original_move if next(attempts) < moves else stop)(*args),
        )
        commit_update([(1, "new"), (2, "added")], ["parts/key=1", "note"])
    assert is_published(spark, f"{folder}/parts")
    actual = [
        values(spark.read.parquet(f"{folder}/{name}"), "value", order="value")
        for name in ("parts", "note")
    ]
    assert actual == (
        [["added", "kept", "new"], ["new"]] if moves else [["kept", "old"], ["old"]]
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_job_scratch_cleans_up_only_its_own_intermediate_results(spark):
    outer_df = materialize(spark.range(3), "numbers")
    with job_scratch(spark):
        inner_df = materialize(outer_df, "numbers")
    assert [
        filesystem.exists(spark, df.inputFiles()[0]) for df in (outer_df, inner_df)
    ] == [True, False]


def test_caller_session_config_is_preserved(spark, folder):
    session = spark.newSession()
    config_key = "spark.sql.constraintPropagation.enabled"
    session.conf.unset(config_key)
    publish_csv(materialize(session.range(3), "numbers"), folder)
    assert session.conf.get(config_key) == "true"


def test_cluster_requires_checkpoint_dir():
    session_stub = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_root(session_stub)


@pytest.mark.parametrize(
    "changes",
    [
        {"features": {"horizons": [1, 0]}},
        {"features": {"rolling_windows": [-5]}},
        {"features": {"regime_quantiles": [0.8, 0.2]}},
        {"labels": {"horizon": 0}},
        {"labels": {"threshold": -1}},
        {"training": {"models": ["crystal_ball"]}},
        {"training": {"purge": -1}},
        {"training": {"misspelt": 1}},
    ],
)
def test_invalid_setting_raises_error_with_setting_name(changes):
    ((setting_name,),) = changes.values()
    with pytest.raises(ValueError, match=setting_name):
        settings.apply_overrides(settings.ResearchSettings(), changes)
