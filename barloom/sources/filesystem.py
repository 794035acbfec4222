"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from contextlib import closing

from pyspark.sql import SparkSession


def _get_jvm_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` qualified with its scheme and authority, as it appears in Spark's file listings."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    # Concatenate the paths in the JVM to avoid several Py4J round trips per path.
    paths = _get_jvm_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = (
        _get_jvm_class(spark, "scala.Predef").genericWrapArray(paths).mkString("\n")
    )
    return sorted(entry.rsplit("/", 1)[1] for entry in listing.split("\n") if entry)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not already exist."""
    fs, target_path = _get_filesystem_and_path(spark, target)
    if not fs.exists(target_path.getParent()):
        fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        _get_filesystem_and_path(spark, source)[1], target_path
    ):
        raise OSError(f"could not move {source} to {target}")


def write_lines(spark: SparkSession, path: str, lines: Iterable[str]) -> None:
    """Atomically create a small text file by writing a temporary file and renaming it."""
    temp_path = f"{path}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, temp_path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write("\n".join(lines).encode())
    move(spark, temp_path, path)


def read_lines(spark: SparkSession, path: str) -> list[str]:
    """Read all lines of a small text file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode().splitlines()


def create_temp_dir(spark: SparkSession, path: str) -> None:
    """Create a new directory that is deleted when the application exits."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Intended only for this application's own working directories."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.delete(hadoop_path, True)
