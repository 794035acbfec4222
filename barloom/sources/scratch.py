"""Intermediate results stored in the cluster's shared directory, so they survive executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from barloom.session import configured, use_runtime_defaults
from barloom.sources import filesystem

_application_folders: dict[tuple[str, str], str] = {}
_lock = threading.Lock()
_table_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_job_folders: ContextVar[list[str] | None] = ContextVar("job_folders", default=None)


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may do without one."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file://{tempfile.gettempdir()}"


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in this application's scratch directory, which is deleted when the application exits."""
    checkpoint_root = get_checkpoint_root(spark)
    key = (spark.sparkContext.applicationId, checkpoint_root)
    with _lock:
        if key not in _application_folders:
            folder = f"{checkpoint_root}/barloom-{uuid.uuid4().hex}"
            filesystem.create_temp_dir(spark, folder)
            _application_folders[key] = folder
    return f"{_application_folders[key]}/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_folder(spark: SparkSession) -> None:
    """Set a scratch checkpoint directory if none is set. Spark ML only checkpoints long fits when it has one."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(new_scratch_path(spark, "checkpoints"))


def materialize(rows: DataFrame, name: str, **options: str) -> DataFrame:
    """Write ``rows`` to Parquet and read them back to truncate lineage and give the optimiser accurate size stats."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, name)
    with use_runtime_defaults(spark):
        rows.write.options(**options).parquet(path)
    return _register_table_folder(spark.read.schema(rows.schema).parquet(path), path)


def materialize_bucketed(
    rows: DataFrame,
    name: str,
    key: str | list[str],
    buckets: int,
    partition_cols: Sequence[str] = (),
    **options: str,
) -> DataFrame:
    """Materialize ``rows`` as a bucketed table, so joining or grouping by ``key`` does not shuffle it.

    Filters on ``partition_cols`` benefit from partition pruning.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, name)
    table_name = f"barloom_{uuid.uuid4().hex}"
    writer = rows.write.options(path=path, **options).bucketBy(buckets, key)
    # Spark only gets bucketing metadata from the catalog. With catalog partition management disabled, the DataFrame
    # lists its own partitions and stays valid after the table is dropped.
    with use_runtime_defaults(spark), configured(
        spark, {"spark.sql.hive.manageFilesourcePartitions": "false"}
    ):
        writer.saveAsTable(
            table_name, "parquet", partitionBy=list(partition_cols) or None
        )
        try:
            return _register_table_folder(spark.table(table_name), path)
        finally:
            spark.sql(f"DROP TABLE {table_name}")


def _register_table_folder(df: DataFrame, path: str) -> DataFrame:
    _table_folders[df] = path
    if (folders := _job_folders.get()) is not None:
        folders.append(path)
    return df


def release(*dfs: DataFrame) -> None:
    """Delete the files of materialized DataFrames that are no longer needed. Other DataFrames are ignored."""
    for df in dfs:
        if path := _table_folders.pop(df, None):
            filesystem.remove(df.sparkSession, path)


@contextmanager
def job_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete everything materialized inside the block. Intended for jobs that write their own output."""
    folders: list[str] = []
    token = _job_folders.set(folders)
    try:
        yield
    finally:
        _job_folders.reset(token)
        for path in folders:
            filesystem.remove(spark, path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lost partitions are recomputed from lineage."""
    with use_runtime_defaults(rows.sparkSession):
        rows.persist()
        try:
            yield rows
        finally:
            rows.unpersist()
