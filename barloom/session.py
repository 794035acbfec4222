"""Spark session setup, tuning and concurrency helpers. None of these affect query results."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from barloom.settings import Layout

Result = TypeVar("Result")

_STARTUP_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Detailed plan descriptions are unused without the Spark UI and are expensive to render for wide plans.
    "spark.sql.ui.explainMode": "simple",
    # A single feature task generates roughly enough classes to fill the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_RUNTIME_DEFAULTS = {
    # The JVM interprets methods above this bytecode size instead of JIT-compiling them.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Constraint propagation takes quadratic time in the number of columns.
    "spark.sql.constraintPropagation.enabled": "false",
    # Spark's default INT96 timestamps have no Parquet statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Otherwise a small cached batch keeps as many partitions as the largest shuffle needs.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Bars compress well and window functions are expensive per row, so even a partition under 1 MB justifies a task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Apply last-N window limits within each partition before the shuffle for any N, not just up to 1000 rows.
    "spark.sql.optimizer.windowGroupLimitThreshold": str(2**31 - 1),
}

# For multi-step jobs that materialize each step's output and never reuse its shuffle files.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_PARTITION_SETTINGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)


def create_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session with the library's defaults, including the UTC time zone."""
    builder = SparkSession.builder.appName("barloom")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**_STARTUP_DEFAULTS, **_RUNTIME_DEFAULTS, **(conf or {})}
    ).getOrCreate()


def use_runtime_defaults(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily apply the library's runtime defaults for any config keys the session has not set."""
    # By default, Spark's partition discovery launches one task per directory of an export.
    discovery_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            get_partition_count(spark)
        )
    }
    defaults = (_RUNTIME_DEFAULTS | SHUFFLE_CLEANUP_CONF | discovery_conf).items()
    return configured(
        spark,
        {key: value for key, value in defaults if spark.conf.get(key, None) is None},
    )


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override runtime settings, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    to_restore = {
        key: value for key, value in previous.items() if value != settings[key]
    }
    for key in to_restore:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key, value in to_restore.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_partition_count(spark: SparkSession, per_core: int = 1) -> int:
    """Return the partition count for a stage that is compute-heavy relative to its input size.

    Adaptive query execution coalesces partitions by byte size, so such a stage needs an explicit partition count.
    """
    configured_counts = (
        int(spark.conf.get(key, None) or 0) for key in _PARTITION_SETTINGS
    )
    return max(*configured_counts, per_core * spark.sparkContext.defaultParallelism)


def use_min_shuffle_partitions(
    spark: SparkSession, min_partitions: int
) -> AbstractContextManager[None]:
    """Temporarily raise the initial shuffle partition count to at least ``min_partitions``."""
    return configured(
        spark,
        (
            {_PARTITION_SETTINGS[1]: str(min_partitions)}
            if min_partitions > get_partition_count(spark)
            else {}
        ),
    )


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark jobs concurrently to keep the executors busy between stages."""
    with use_runtime_defaults(spark), ThreadPoolExecutor(
        Layout.of(spark).parallel_jobs
    ) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
