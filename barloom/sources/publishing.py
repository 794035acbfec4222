"""Publish output tables as plain Parquet or CSV directories at fixed paths, readable by any tool.

A job stages all new files under ``_pending``, next to the tables, and commits by writing a manifest of the paths they
supersede. Only then are the files moved into place. A failure before the commit leaves the tables unchanged; after it,
the remaining moves are completed the next time the tables are opened. Superseded files are archived under ``_history``
so that a bad load can be rolled back; output from earlier runs is never deleted. Each table supports only one writer
at a time.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from barloom.session import use_runtime_defaults
from barloom.sources import filesystem

CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Computed feature values rarely repeat, so dictionary encoding only adds overhead.
# Snappy barely compresses data without repeats, whereas Zstandard also applies entropy coding.
FEATURE_OPTIONS = {"compression": "zstd", "parquet.enable.dictionary": "false"}
# A row containing a random forest takes megabytes, so the writer must check the page size after every row.
MODEL_OPTIONS = {
    **FEATURE_OPTIONS,
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "10",
}


class TableTransaction:
    """Changes to a group of tables in ``folder`` that are committed together. ``name`` identifies the group."""

    def __init__(self, spark: SparkSession, folder: str, name: str) -> None:
        recover_pending_commits(spark, folder, name)
        self.spark, self.folder = spark, folder
        self.run = f"{name}/{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"
        self.work = f"{folder}/_pending/{self.run}"

    def stage(
        self,
        rows: DataFrame,
        table: str,
        partition_by: Sequence[str] = (),
        options: Mapping[str, str] | None = None,
        format: str = "parquet",
    ) -> DataFrame:
        """Stage rows to add to a table and return a DataFrame over the staged files, valid until ``commit``."""
        return _read_back(
            rows,
            self.write(rows, table, partition_by, options, format),
            format,
            options,
        )

    def write(
        self,
        rows: DataFrame,
        table: str,
        partition_by: Sequence[str],
        options: Mapping[str, str] | None,
        format: str,
    ) -> str:
        """Stage rows and return the staging path, skipping the file listing that ``stage`` needs to read them back."""
        path = f"{self.work}/new/{table}"
        with use_runtime_defaults(self.spark):
            rows.write.save(
                path, format, partitionBy=list(partition_by) or None, **(options or {})
            )
        return path

    def commit(self, superseded: Iterable[str] = ()) -> None:
        """Commit the staged rows, replacing the ``superseded`` tables or partitions (paths relative to ``folder``)."""
        filesystem.write_lines(self.spark, f"{self.work}/superseded", superseded)
        _apply_commit(self.spark, self.folder, self.run)


def recover_pending_commits(spark: SparkSession, folder: str, name: str) -> None:
    """Complete any transactions on a table group that were committed but not fully applied."""
    for run_id in filesystem.list_dir(spark, f"{folder}/_pending/{name}"):
        if filesystem.exists(spark, f"{folder}/_pending/{name}/{run_id}/superseded"):
            _apply_commit(spark, folder, f"{name}/{run_id}")


def publish(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
    format: str = "parquet",
    append: bool = False,
) -> DataFrame:
    """Overwrite or append to the table at ``path`` and return it. ``rows`` may be derived from the same table."""
    folder, name = filesystem.qualify_path(rows.sparkSession, path).rsplit("/", 1)
    transaction = TableTransaction(rows.sparkSession, folder, name)
    transaction.write(rows, name, partition_by, options, format)
    transaction.commit([] if append else [name])
    return _read_back(rows, path, format, options)


def publish_csv(rows: DataFrame, path: str) -> DataFrame:
    """Publish a report as CSV with a header. String columns are keys, so empty values read back as empty, not null."""
    return publish(
        rows, path, options=CSV_OPTIONS | {"multiLine": "true"}, format="csv"
    ).fillna("")


def publish_in_parts(
    spark: SparkSession, folder: str, jobs: Sequence[Callable[[str], object]]
) -> None:
    """Run jobs sequentially, each publishing its part of the same tables to the directory passed to it.

    The tables under ``folder`` are replaced only after the last job, by moving the files of all parts into place.
    """
    if len(jobs) == 1:
        jobs[0](folder)
        return
    parts_transaction = TableTransaction(spark, folder, "_parts")
    part_dirs = [f"{parts_transaction.work}/{index}" for index in range(len(jobs))]
    for job, part_dir in zip(jobs, part_dirs):
        job(part_dir)
    for table in (
        name
        for name in filesystem.list_dir(spark, part_dirs[0])
        if not name.startswith("_")
    ):
        transaction = TableTransaction(spark, folder, table)
        for part_dir in part_dirs:
            _merge_folders(
                spark, f"{part_dir}/{table}", f"{transaction.work}/new/{table}"
            )
        transaction.commit([table])
    parts_transaction.commit()


def is_published(spark: SparkSession, path: str) -> bool:
    """Recover any pending commits and return whether a published table exists at ``path``."""
    recover_pending_commits(spark, *filesystem.qualify_path(spark, path).rsplit("/", 1))
    return filesystem.exists(spark, path)


def _read_back(
    rows: DataFrame, path: str, format: str, options: Mapping[str, str] | None
) -> DataFrame:
    with use_runtime_defaults(rows.sparkSession):
        written_df = rows.sparkSession.read.load(
            path, format, rows.schema, **(options or {})
        )
    return (
        written_df
        if written_df.columns == rows.columns
        else written_df.select(*rows.columns)
    )


def _apply_commit(spark: SparkSession, folder: str, run: str) -> None:
    """Apply a committed transaction. Every step is safe to retry after an interruption."""
    staging_dir = f"{folder}/_pending/{run}"
    if not filesystem.exists(spark, f"{staging_dir}/cleared"):
        for path in filesystem.read_lines(spark, f"{staging_dir}/superseded"):
            if filesystem.exists(spark, f"{folder}/{path}"):
                filesystem.move(spark, f"{folder}/{path}", f"{staging_dir}/old/{path}")
        filesystem.write_lines(spark, f"{staging_dir}/cleared", [])
    _merge_folders(spark, f"{staging_dir}/new", folder)
    filesystem.move(spark, staging_dir, f"{folder}/_history/{run}")


def _merge_folders(spark: SparkSession, source: str, target: str) -> None:
    existing_names = set(filesystem.list_dir(spark, target))
    for name in filesystem.list_dir(spark, source):
        if name not in existing_names:
            filesystem.move(spark, f"{source}/{name}", f"{target}/{name}")
        elif not name.startswith("_"):
            _merge_folders(spark, f"{source}/{name}", f"{target}/{name}")
