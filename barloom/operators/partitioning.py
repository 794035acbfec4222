"""Partitioning and join helpers that handle data skew, where one series holds a large share of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from barloom.functions import clock
from barloom.functions.sql import derive
from barloom.session import get_partition_count
from barloom.settings import Layout


def repartition_across_cores(df: DataFrame, *keys: str, per_core: int = 1) -> DataFrame:
    """Repartition by ``keys`` across all cores, ahead of a row-expanding or compute-heavy step."""
    return df.repartition(get_partition_count(df.sparkSession, per_core), *keys)


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], rows_per_task: int
) -> DataFrame:
    """Count the rows and repartition by ``keys`` so that each task gets at most about ``rows_per_task`` rows.

    Adaptive query execution (AQE) sizes partitions by compressed bytes, so it can assign millions of highly
    compressible rows to a single task.
    """
    num_tasks = -(-df.count() // rows_per_task)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(num_tasks, num_cores), *keys) if num_tasks > 1 else df


def join_per_series(
    df: DataFrame,
    lookup_df: DataFrame,
    how: str = "inner",
    keys: Sequence[str] = ("symbol",),
    spread: str = "timestamp",
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per series, using a salted join key.

    The lookup table grows with the data, so broadcasting is left to Spark's size threshold. In case it is too large
    to broadcast, ``df`` is salted with a hash of the ``spread`` column. Salting also gives each side its own shuffle,
    which AQE needs in order to split any partition that is still skewed.
    """
    num_salts = Layout.of(df.sparkSession).salts
    salted_df = derive(df, _salt=f"pmod(hash({spread}), {num_salts})")
    replicated_df = lookup_df.selectExpr(
        "*", f"explode(sequence(0, {num_salts - 1})) AS _salt"
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def add_time_bucket(df: DataFrame) -> DataFrame:
    """Add ``_bucket``, the index of each row's time bucket."""
    return derive(
        df, _bucket=clock.time_bucket(Layout.of(df.sparkSession).bucket_minutes)
    )


def add_row_block(df: DataFrame) -> DataFrame:
    """Add ``_block``, the index of each row's fixed-size block of consecutive ``row_idx`` values."""
    return derive(df, _block=f"row_idx div {Layout.of(df.sparkSession).chunk_rows}")


def explode_range_blocks(ranges: DataFrame, start: str, end: str) -> DataFrame:
    """Explode each ``row_idx`` range ``[start, end)`` into one row per ``_block`` that it overlaps."""
    block_size = Layout.of(ranges.sparkSession).chunk_rows
    blocks_expr = f"explode(sequence(({start}) div {block_size}, ({end} - 1) div {block_size})) AS _block"
    return ranges.filter(f"{start} < {end}").selectExpr("*", blocks_expr)


def join_ranges(df: DataFrame, ranges: DataFrame, start: str, end: str) -> DataFrame:
    """Join each row to the ranges of its symbol that contain its ``row_idx``.

    Adding the block to the join key distributes a long series over many tasks and compares each row only with the
    ranges that overlap its block.
    """
    joined_df = add_row_block(df).join(
        explode_range_blocks(ranges, start, end), ["symbol", "_block"]
    )
    return joined_df.filter(f"row_idx >= {start} AND row_idx < {end}").drop("_block")
