"""Tests for the CLI. The training tests cover running the full study through it."""

import pytest

from barloom import cli
from barloom.commands import LiveJobs
from barloom.sources.publishing import publish
from barloom.sources.tables import create_empty_df
from tests.comparing import values
from tests.market import make_bars, make_day_file, make_instrument, write_tables


def test_every_query_is_listed_with_a_description(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) > 90 and all(line.endswith(".") for line in lines)


def test_query_output_directory_is_named_after_query(spark, awkward, folder):
    cli.main(["query", "resume_points", "--data", awkward, "--output", folder])
    assert spark.read.parquet(f"{folder}/resume_points").count() == 8


def test_merges_csv_files_from_directory(spark, tmp_path, folder):
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv" / "A_M5.csv").write_text(
        "timestamp,open,high,low,close,volume\n2024-01-02 00:00:00,1,1,1,1,1"
    )
    data_dir = write_tables(
        tmp_path / "tables",
        {"instruments": [make_instrument("A")], "bars": make_bars([1])},
    )
    cli.main(
        [
            "merge",
            "--data",
            data_dir,
            "--output",
            folder,
            "--csv-files",
            str(tmp_path / "csv"),
        ]
    )
    assert values(spark.read.parquet(f"{folder}/merged"), "origin") == ["store", "csv"]


@pytest.mark.parametrize(
    "name", [name for name in vars(LiveJobs) if not name.startswith("_")]
)
def test_every_live_job_starts_with_empty_source(spark, awkward, tmp_path, name):
    (tmp_path / "incoming").mkdir()
    if name == "score":
        publish(
            create_empty_df(spark, "symbol string, fold int, inputs array<string>"),
            f"{tmp_path}/models",
        )
    cli.main(
        [
            "live",
            name,
            "--data",
            awkward,
            "--output",
            str(tmp_path),
            "--source",
            str(tmp_path / "incoming"),
        ]
    )
    assert (tmp_path / "live" / name / "progress").is_dir()


def test_directory_audit_reports_empty_file(spark, tmp_path, folder):
    symbol_dir = tmp_path / "landed + late" / "A"
    symbol_dir.mkdir(parents=True)
    (symbol_dir / "2024-01-01.bi5").write_bytes(make_day_file([(0, 1, 1, 1, 1, 1)]))
    (symbol_dir / "2024-01-02.bi5").touch()
    data_dir = write_tables(
        tmp_path / "tables", {"instruments": [make_instrument("A")]}
    )
    cli.main(
        [
            "audit",
            "--data",
            data_dir,
            "--output",
            folder,
            "--day-files",
            str(symbol_dir.parent),
        ]
    )
    report = spark.read.csv(f"{folder}/day_file_audit", header=True)
    assert values(report, "path", "status", order="path") == [
        ("A/2024-01-01.bi5", "ok"),
        ("A/2024-01-02.bi5", "empty"),
    ]


@pytest.mark.parametrize("job", ["backfill", "refresh", "merge", "daily"])
def test_loading_jobs_run_twice_on_empty_tables(spark, tmp_path, folder, caplog, job):
    for _ in range(2):
        cli.main(
            [job, "--data", write_tables(tmp_path / "tables", {}), "--output", folder]
        )
    assert caplog.text.count(": 0 rows") == 2
