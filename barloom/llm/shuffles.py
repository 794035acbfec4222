"""Skew-resistant shuffle helpers that clean up their shuffle files."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
)

from barloom.session import SHUFFLE_CLEANUP_CONF, configured, get_partition_count
from barloom.settings import Layout
from barloom.sources.scratch import materialize, materialize_bucketed

TILE_KEY = ("low_part", "high_part")

_MAX_FILE_BUCKETS = 100_000


def staged(rows: DataFrame, name: str) -> DataFrame:
    """Materialize ``rows`` to shared scratch storage and immediately free the upstream shuffle files."""
    with configured(rows.sparkSession, SHUFFLE_CLEANUP_CONF):
        return materialize(rows, name, compression="zstd")


def stage_bucketed(rows: DataFrame, name: str, bucket_key: str) -> DataFrame:
    """Like ``staged``, but bucketed so that grouping the result by ``bucket_key`` needs no shuffle."""
    num_buckets = min(get_partition_count(rows.sparkSession), _MAX_FILE_BUCKETS)
    with configured(rows.sparkSession, SHUFFLE_CLEANUP_CONF):
        return materialize_bucketed(
            rows, name, bucket_key, num_buckets, compression="zstd"
        )


def private_name(purpose: str) -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{purpose}_{uuid.uuid4().hex[:12]}"


def salted_left_join(
    rows: DataFrame, lookup_df: DataFrame, join_key: str, salt_source: Column
) -> DataFrame:
    """Left-join ``rows`` to a lookup table that has one row per join key.

    The join key is salted with a hash of ``salt_source``. Salting also forces a dedicated shuffle on both sides, which
    adaptive query execution needs in order to split partitions that are still skewed.
    """
    salt_col = private_name("salt")
    num_salts = Layout.of(rows.sparkSession).salts
    replicated_df = lookup_df.withColumn(
        salt_col, explode(sequence(lit(0), lit(num_salts - 1)))
    )
    joined_df = rows.withColumn(
        salt_col, pmod(F.hash(salt_source), lit(num_salts))
    ).join(replicated_df, [join_key, salt_col], "left")
    return joined_df.drop(salt_col)


def split_into_tiles(
    rows: DataFrame, bucket_cols: Sequence[str], member_col: str, part_rows: int
) -> DataFrame:
    """Split buckets into tiles of bounded size for all-pairs comparison.

    An oversized bucket is hashed into parts of about ``part_rows`` members, and each pair of parts forms a tile. Each
    row is replicated to all of its tiles, with its ``part`` and the ``TILE_KEY`` columns added. Members of the same
    part should be compared only in the diagonal tile, which pairs that part with itself. Every other bucket forms a
    single diagonal tile.
    """
    part_counts_df = rows.groupBy(*bucket_cols).agg(
        ceil(count("*") / part_rows).cast("int").alias("parts")
    )
    oversized_df = staged(part_counts_df.filter("parts > 1"), "crowded-buckets")
    paired_df = rows.join(oversized_df, list(bucket_cols), "left").selectExpr(
        *rows.columns,
        f"pmod(hash({member_col}), coalesce(parts, 1)) AS part",
        "explode(sequence(0, coalesce(parts, 1) - 1)) AS other",
    )
    return paired_df.withColumns(
        dict(zip(TILE_KEY, (least("part", "other"), greatest("part", "other"))))
    ).drop("other")
