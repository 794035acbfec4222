"""Readers that load the input tables with their declared schemas."""

from __future__ import annotations

import logging
from itertools import islice

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barloom.functions.sql import named
from barloom.operators.partitioning import join_per_series
from barloom.schema import SCHEMAS
from barloom.sources import filesystem

logger = logging.getLogger(__name__)

_MAX_NAMES_PER_WARNING = 100


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` lets the optimiser treat it as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


def read_ignoring_corrupt_files(
    spark: SparkSession, path: str, schema: str
) -> DataFrame:
    """Read a Parquet table, skipping corrupt data. The caller must handle any missing rows."""
    return spark.read.schema(schema).option("ignoreCorruptFiles", "true").parquet(path)


def read_bars_if_exists(spark: SparkSession, path: str) -> DataFrame:
    """Read the series known to be intact from plain Parquet files. Return an empty DataFrame if the path is missing.

    A load would fill the gap left by a corrupt file with synthetic bars, so any series that may have rows in one is
    excluded with a warning. If the affected symbols cannot be determined from the file's ``symbol`` column or its
    ``symbol=`` partition directory, all series are excluded.
    """
    if not filesystem.exists(spark, path):
        logger.warning("no bars are stored at %s", path)
        return create_empty_df(spark, SCHEMAS["bars"])
    bars = read_ignoring_corrupt_files(spark, path, SCHEMAS["bars"])
    try:
        spark.read.schema(SCHEMAS["bars"]).parquet(path).write.format("noop").mode(
            "append"
        ).save()
    except (Py4JJavaError, PySparkException) as exc:
        if "FAILED_READ_FILE" not in str(exc):
            raise
        affected_symbols = _find_symbols_in_corrupt_files(bars)
        logger.warning("some files at %s cannot be read", path)
        warn_missing_series(affected_symbols, path)
        return join_per_series(bars, affected_symbols, "left_anti").select(
            *bars.columns
        )
    return spark.read.schema(SCHEMAS["bars"]).parquet(path)


def warn_missing_series(series_names: DataFrame, path: str) -> None:
    """Log warnings listing the series that are not fully readable and are treated as missing."""
    rows = series_names.toLocalIterator()
    while batch := sorted(name for (name,) in islice(rows, _MAX_NAMES_PER_WARNING)):
        logger.warning(
            "these series at %s cannot be read in full and count as not stored: %s",
            path,
            ", ".join(batch),
        )


def read_folder(spark: SparkSession, folder: str, streaming: bool = False) -> DataFrame:
    """Recursively read the non-empty files in ``folder`` as ``path`` (relative), ``content`` and ``landed_at``."""
    reader = spark.readStream if streaming else spark.read
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    files = reader.load(folder, "binaryFile", schema, recursiveFileLookup="true")
    prefix = filesystem.qualify_path(spark, folder).rstrip("/") + "/"
    return files.selectExpr(
        f"substring(path, {len(prefix) + 1}) AS path",
        "content",
        "modificationTime AS landed_at",
    )


def read_folder_with_empty_files(spark: SparkSession, folder: str) -> DataFrame:
    """Like ``read_folder``, but include zero-byte files, which Spark lists but skips. Their ``landed_at`` is null."""
    files = read_folder(spark, folder)
    depth = len(
        [
            segment
            for segment in filesystem.qualify_path(spark, folder).split("/")[1:]
            if segment
        ]
    )
    path_expr = f"regexp_replace({_url_decode_sql('file')}, '^(/[^/]+){{{depth}}}/', '') AS path"
    empty_files = (
        _list_input_files(files)
        .selectExpr(path_expr, "X'' AS content")
        .join(files, "path", "left_anti")
    )
    return files.unionByName(empty_files, allowMissingColumns=True)


def _with_file_column(df: DataFrame, uri_col: str) -> DataFrame:
    """Add a ``file`` column holding the URI without its scheme, which file listings and scans format differently."""
    return df.selectExpr("*", f"regexp_replace({uri_col}, '^[^/]*/+', '/') AS file")


def _list_input_files(df: DataFrame) -> DataFrame:
    return _with_file_column(
        df.sparkSession.createDataFrame(df.inputFiles(), "string"), "value"
    )


def _url_decode_sql(expr: str) -> str:
    return f"url_decode(replace({expr}, '+', '%2B'))"


def _find_symbols_in_corrupt_files(bars: DataFrame) -> DataFrame:
    """Return the symbols that may have rows in a file with fewer readable rows than its Parquet footer reports."""

    def count_readable_rows(columns: list[str], alias: str) -> DataFrame:
        # A plain count would not make Spark read the columns.
        return df.groupBy("file").agg(
            *named(
                {alias: f"count_if(length(to_json(struct({', '.join(columns)}))) > 0)"}
            )
        )

    df = _with_file_column(bars, "_metadata.file_path")
    files = _list_input_files(bars)
    for counts in (
        df.groupBy("file").count(),
        count_readable_rows(["symbol"], "named"),
        count_readable_rows(bars.columns, "whole"),
    ):
        files = files.join(counts, "file", "left")
    corrupt_files = files.filter("count IS NULL OR NOT whole <=> count")
    partition_expr = _url_decode_sql(
        _url_decode_sql("regexp_extract(file, '/symbol=([^/]+)/')")
    )
    if not corrupt_files.filter(
        f"{partition_expr} = '' AND (count IS NULL OR NOT named <=> count)"
    ).isEmpty():
        return bars.select("symbol").distinct()
    symbols_in_files = (
        df.select("symbol", "file")
        .distinct()
        .join(corrupt_files, "file", "left_semi")
        .select("symbol")
    )
    return symbols_in_files.union(
        corrupt_files.filter(f"{partition_expr} <> ''").selectExpr(partition_expr)
    ).distinct()
