"""Tests for exactly-once output when a streaming job stops between writing a batch and Spark committing it."""

from dataclasses import replace

import pytest

from barloom.operators.evaluation import bar_returns
from barloom.sources.tables import read_folder
from barloom.streaming import ingest
from tests.comparing import values
from tests.market import at, make_day_file, make_df, make_instrument

TIME_ORDER_EXPR = "unix_micros(timestamp)"


def test_day_file_ingest_deduplicates_by_earliest_day_even_if_it_arrives_late(
    spark, tmp_path, folder
):
    landing_dir = tmp_path / "landing"
    (landing_dir / "A").mkdir(parents=True)
    ingest_job = ingest.ingest_day_files(
        make_df(spark, [make_instrument("A")], "instruments"), folder
    )
    for day, offset, volume in [
        ("2024-01-01", 0, 1),
        ("2023-12-31", 86_400_000, 2),
        ("2024-01-02", -86_400_000, 3),
    ]:
        (landing_dir / "A" / f"{day}.bi5").write_bytes(
            make_day_file([(offset, 1, 1, 1, 1, volume)])
        )
        ingest_job.catch_up(read_folder(spark, str(landing_dir), streaming=True))
    assert values(ingest_job.result(), "timestamp", "volume") == [(at(0), 2)]
