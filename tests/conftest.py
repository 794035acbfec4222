"""Fixtures shared by all tests."""

import os
from dataclasses import fields

import pytest

from barloom.session import create_session
from barloom.settings import Layout
from tests.market import awkward_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone far from UTC, with a 30-minute DST shift, to expose time zone dependencies."""
    session = create_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Australia/Lord_Howe",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Return the directory holding the sample tables for each scale factor, or skip if it is not configured."""
    return os.environ.get("TEST_DATA_DIR") or pytest.skip(
        "TEST_DATA_DIR names no sample tables"
    )


@pytest.fixture
def configure(spark):
    """Override Spark settings for the duration of a test."""
    original_conf = {}

    def set_conf(settings):
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def layout(configure):
    """Override ``Layout`` fields for the duration of a test."""

    def set_layout(**overrides):
        assert set(overrides) <= {field.name for field in fields(Layout)}
        configure({f"spark.barloom.{name}": value for name, value in overrides.items()})

    return set_layout


@pytest.fixture
def tiny_pieces(configure, layout):
    """Use chunks, cells, buckets and batches much smaller than any window, so short series cross all boundary types."""
    layout(chunk_rows=37, cell_minutes=20, bucket_minutes=45, salts=3)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 53})


@pytest.fixture
def folder(tmp_path):
    """Return the path of an output directory that does not exist yet."""
    return str(tmp_path / "output")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Write the edge-case tables from ``awkward_tables`` and return their directory."""
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward_tables())
