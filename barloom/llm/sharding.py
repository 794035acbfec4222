"""Assign rows to contiguous shards of nearly equal byte size using global prefix sums. Uses only Spark SQL."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    greatest,
    lit,
    octet_length,
    spark_partition_id,
    struct,
)

from barloom.llm.shuffles import private_name, stage_bucketed
from barloom.session import get_partition_count


def stored_size(overhead: int = 8) -> Column:
    """Return the UTF-8 byte length of ``text`` (0 if null) plus the per-record overhead."""
    return coalesce(octet_length("text"), lit(0)).cast("bigint") + overhead


def assign_shards(
    df: DataFrame, num_shards: int, size: Column, order: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot``, the row's zero-based position within its shard.

    Rows are sorted by ``order`` and their cumulative size is split into equal intervals. Each row goes to the shard
    containing its midpoint, so no shard deviates from its target size by more than the largest row. Each task processes
    one range partition at a time, adding its local running sum to the total of the preceding partitions. Rows are
    shuffled once, and skewed keys are split across several partitions.

    Null, zero and negative sizes count as 1. Null keys sort first. Rows with equal keys, including duplicates, get
    consecutive positions in arbitrary order; add columns to ``order`` to break ties. Some shards are left empty if a
    row is larger than a shard or there are fewer rows than shards. Existing columns are preserved unless they share a
    name with an output column, and empty input produces empty output.
    """
    if num_shards < 1:
        raise ValueError(f"shards must be positive, got {num_shards}")
    temp_names = ("weight", "origin", "part", "offsets", "rank", "first")
    (
        weight_col,
        source_partition_col,
        partition_col,
        offsets_col,
        rank_col,
        first_rank_col,
    ) = map(private_name, temp_names)
    # The input partition id distinguishes duplicate rows. Unlike a row number, it is stable across task retries.
    weighted = df.withColumns(
        {
            weight_col: greatest(size.cast("bigint"), lit(1)),
            source_partition_col: spark_partition_id(),
        }
    )
    partitioned = weighted.repartitionByRange(
        get_partition_count(df.sparkSession), *order, weight_col, source_partition_col
    ).drop(source_partition_col)
    # Range boundaries come from sampling, so materialize the partitions before aggregating over them.
    partitioned = stage_bucketed(
        partitioned.withColumn(partition_col, spark_partition_id()),
        "ranges",
        partition_col,
    )

    running_window = (
        Window.partitionBy(partition_col)
        .orderBy(*order, weight_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end_offset = col(offsets_col)["bytes_before"] + F.sum(weight_col).over(
        running_window
    )
    twice_midpoint = (2 * end_offset - col(weight_col)).cast("decimal(20, 0)")
    sharded = partitioned.join(
        broadcast(
            _compute_range_offsets(partitioned, partition_col, weight_col).toDF(
                partition_col, offsets_col
            )
        ),
        partition_col,
    ).withColumns(
        {
            "size": col(weight_col),
            "shard": call_function(
                "div", twice_midpoint * num_shards, 2 * col(offsets_col)["all_bytes"]
            ).cast("int"),
            rank_col: col(offsets_col)["rows_before"] + count("*").over(running_window),
        }
    )
    # Safe to broadcast: this has one row per shard, just as the offsets have one row per partition.
    shard_starts = sharded.groupBy(col("shard").alias(partition_col)).agg(
        F.min(rank_col).alias(first_rank_col)
    )
    joined = sharded.drop(partition_col).join(
        broadcast(shard_starts), col("shard") == col(partition_col)
    )
    return joined.withColumn("slot", col(rank_col) - col(first_rank_col)).drop(
        weight_col, partition_col, offsets_col, rank_col, first_rank_col
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of ``assign_shards`` to a new directory as Parquet, partitioned by shard and sorted by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _compute_range_offsets(
    partitioned: DataFrame, partition_col: str, weight_col: str
) -> DataFrame:
    """Return the starting byte and row offsets of each range partition, along with the overall byte total."""
    totals = partitioned.groupBy(partition_col).agg(
        F.sum(weight_col).alias("bytes"), count("*").alias("rows")
    )
    running_window = Window.orderBy(partition_col)
    global_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = struct(
        (F.sum("bytes").over(running_window) - col("bytes")).alias("bytes_before"),
        (F.sum("rows").over(running_window) - col("rows")).alias("rows_before"),
        F.sum("bytes").over(global_window).alias("all_bytes"),
    )
    return totals.select(partition_col, offsets)
