"""Tests that the daily job's incremental updates match a full SQL rebuild from the bars."""

import pytest
from barloom.queries import labels, labels_sql, loading
from barloom.settings import ResearchSettings
from tests.comparing import assert_same_rows, normalise_table, run_sql, values
from tests.market import at, stop, write_tables

SETTINGS = ResearchSettings(load=loading.SETTINGS)


def test_daily_update_reports_row_status_relative_to_initial_table(
    spark, awkward, tmp_path
):
    refreshed_dir = write_tables(
        tmp_path / "refreshed",
        {
            "bars": normalise_table(
                loading.refresh_bar_store(spark, awkward)
            ).to_pylist()
        },
    )
    updated = labels.run_daily_update(spark, awkward).toArrow()
    assert_same_rows(
        updated.drop_columns("status"),
        run_sql(labels_sql.BUILD_LABELLED_TABLE, refreshed_dir),
        atol=1e-9,
    )

    initial_rows = values(
        run_sql(labels_sql.BUILD_LABELLED_TABLE, awkward),
        "symbol",
        "timestamp",
        "label",
    )
    initial_labels = {
        (symbol, timestamp): label for symbol, timestamp, label in initial_rows
    }
    for *key, label, status in values(
        updated, "symbol", "timestamp", "label", "status"
    ):
        assert status == {None: "added", label: "kept"}.get(
            initial_labels.get(tuple(key)), "relabelled"
        )
    assert set(values(updated, "status")) == {"added", "kept", "relabelled"}
