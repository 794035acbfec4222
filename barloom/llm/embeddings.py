"""Detect near-duplicate vectors using random-hyperplane LSH, exact cosine similarity and connected components."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    first,
    monotonically_increasing_id,
)

from barloom.llm.arrays import rebatch_by_group
from barloom.llm.components import label_components, find_component_roots
from barloom.llm.shuffles import TILE_KEY, salted_left_join, staged, split_into_tiles
from barloom.llm.texts import MEGABYTE
from barloom.operators.partitioning import repartition_across_cores
from barloom.session import get_partition_count
from barloom.sources.scratch import release

_BUCKET_KEY = ("table_number", "dimensions", "signature")
_FEWEST_BITS, _MOST_BITS = 8, 30
_PARTITION_BYTES = 16 * MEGABYTE
_LINK_SCHEMA = "node bigint, partners bigint, other bigint"
_VALID_VECTOR_CONDITION = "vec_id IS NOT NULL AND exists(embedding, x -> x != 0) AND forall(embedding, x -> abs(x) < double('Infinity'))"


def find_near_duplicates(
    vectors: DataFrame,
    threshold: float = 0.9,
    miss_rate: float = 1e-4,
    num_bits: int | None = None,
    part_rows: int = 1024,
    tables_at_once: int | None = None,
    seed: int = 7,
) -> DataFrame:
    """Cluster rows by ``embedding`` and return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row.

    Vectors are linked when their cosine similarity, computed in double precision, is at least ``threshold``.
    ``n_links`` counts the other directly linked rows, ``component_id`` is the smallest id in the connected component,
    and ``kept`` marks the vector with that id. Identical vectors are deduplicated before the search, and tasks emit
    counts and spanning links instead of all pairs.

    A row with a null id, or whose vector is null, empty, all zeros or has a null or non-finite element, is kept with
    no links. Vectors of different dimensions are never linked. Duplicate rows each produce a result and are linked to
    each other, but a shared id alone does not create a link. Other columns are ignored. Empty input gives empty output.

    Args:
        miss_rate: probability that a pair exactly at the threshold shares no bucket; it is lower for more similar pairs.
            Determines the number of hash tables, so the recall guarantee is independent of dataset size.
        num_bits: hyperplanes per hash table, capped at 30. Defaults to enough for an average bucket to fit in one part.
        part_rows: buckets with more vectors than this are split into tiles for comparison.
        tables_at_once: hash tables searched per pass, each of which shuffles one copy of the vectors. Does not affect
            the result. Defaults to two, or more as long as each shuffle partition stays within 16 MB.
    """
    if not (0 < threshold < 1 and 0 < miss_rate < 1):
        raise ValueError("threshold and miss_rate must lie between 0 and 1")
    digest_expr = f"if({_VALID_VECTOR_CONDITION}, unhex(sha2(string(embedding), 256)), NULL) AS digest"
    hashed_df = vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding", digest_expr)
    distinct_df = staged(_deduplicate_vectors(hashed_df), "distinct-vectors")

    num_vectors, total_bytes = distinct_df.selectExpr(
        "count(*)", "8 * coalesce(sum(size(embedding)), 1)"
    ).first()
    tables_at_once = tables_at_once or max(
        2, get_partition_count(vectors.sparkSession) * _PARTITION_BYTES // total_bytes
    )
    num_bits = min(
        num_bits or max(_FEWEST_BITS, (num_vectors // part_rows).bit_length()),
        _MOST_BITS,
    )
    num_tables = estimate_num_tables(threshold, num_bits, miss_rate)
    signatures_df = staged(
        distinct_df.withColumn(
            "signatures", _compute_lsh_signatures(num_tables, num_bits, seed)
        ),
        "signed-vectors",
    )
    release(distinct_df)
    table_offsets = range(0, num_tables, tables_at_once)
    link_dfs = [
        _search_hash_tables(signatures_df, offset, tables_at_once, threshold, part_rows)
        for offset in table_offsets
    ]
    links_df = reduce(DataFrame.union, link_dfs)
    components_df = label_components(signatures_df, links_df)

    neighbor_counts_df = links_df.groupBy("node").agg(
        F.sum("partners").alias("partners")
    )
    linked_df = (
        signatures_df.join(neighbor_counts_df, "node", "left")
        .join(components_df, "node", "left")
        .selectExpr(
            "digest",
            "copies - 1 + coalesce(partners, 0) AS links",
            "coalesce(component, id) AS component",
        )
    )
    linked_df = staged(linked_df.filter("links > 0"), "linked-vectors")
    release(signatures_df, components_df, *link_dfs)
    return salted_left_join(
        hashed_df.drop("embedding"), linked_df, "digest", col("vec_id")
    ).selectExpr(
        "vec_id",
        "coalesce(links, 0) AS n_links",
        "coalesce(component, vec_id) AS component_id",
        "coalesce(component = vec_id, true) AS kept",
    )


def estimate_num_tables(threshold: float, num_bits: int, miss_rate: float) -> int:
    """Return the number of hash tables needed to keep the false negative rate at the threshold within ``miss_rate``."""
    collision_prob = (1 - math.acos(threshold) / math.pi) ** num_bits
    return math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))


def _deduplicate_vectors(df: DataFrame) -> DataFrame:
    """Return each distinct valid vector with a unique ``node`` id, its smallest ``id`` and its number of ``copies``."""
    aggregations = (
        F.min("vec_id").alias("id"),
        count("*").alias("copies"),
        first("embedding").alias("embedding"),
    )
    distinct_df = df.filter("digest IS NOT NULL").groupBy("digest").agg(*aggregations)
    return distinct_df.withColumn("node", monotonically_increasing_id())


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as doubles, scaling each by a power of two so squares don't overflow or underflow."""
    values = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _compute_lsh_signatures(num_tables: int, num_bits: int, seed: int) -> Column:
    """Pack the sign bits of the random projections of ``embedding`` into one integer signature per hash table."""

    @arrow_udf("array<int>")
    def hash_vectors(vectors: pa.Array) -> pa.Array:
        lengths = vectors.value_lengths().to_numpy()
        signatures = np.empty((len(vectors), num_tables), np.int32)
        for dimensions in np.unique(lengths).tolist():
            row_idx = np.flatnonzero(lengths == dimensions)
            matrix = _to_scaled_matrix(vectors.take(row_idx))
            rng = np.random.default_rng([seed, dimensions])
            for table_idx in range(num_tables):
                sign_bits = matrix @ rng.standard_normal((dimensions, num_bits)) > 0
                signatures[row_idx, table_idx] = sign_bits @ (1 << np.arange(num_bits))
        return pa.FixedSizeListArray.from_arrays(signatures.ravel(), num_tables).cast(
            pa.list_(pa.int32())
        )

    return hash_vectors("embedding")


def _search_hash_tables(
    signatures_df: DataFrame,
    offset: int,
    num_tables: int,
    threshold: float,
    part_rows: int,
) -> DataFrame:
    """Return neighbor counts and spanning links for pairs that first collide in the given range of hash tables."""
    slice_expr = f"slice(signatures, {offset + 1}, {num_tables})"
    entries_df = signatures_df.selectExpr(
        "*", f"posexplode({slice_expr}) AS (table_number, signature)"
    )
    entries_df = entries_df.drop("digest", "id").withColumn(
        "dimensions", F.size("embedding")
    )
    entries_df = entries_df.withColumn(
        "signatures", F.slice("signatures", 1, col("table_number") + offset)
    )
    tiles_df = repartition_across_cores(
        split_into_tiles(entries_df, _BUCKET_KEY, "node", part_rows),
        *_BUCKET_KEY,
        *TILE_KEY,
    )
    links_df = tiles_df.sortWithinPartitions(*_BUCKET_KEY, *TILE_KEY).mapInArrow(
        partial(_verify_candidates, threshold=threshold), _LINK_SCHEMA
    )
    return staged(links_df, "vector-links")


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    for batch, starts in rebatch_by_group(batches, (*_BUCKET_KEY, *TILE_KEY)):
        spans = zip(starts.tolist(), np.diff(starts, append=len(batch)).tolist())
        link_batches = [
            _find_links_in_tile(batch.slice(start, size), threshold)
            for start, size in spans
            if size > 1
        ]
        if link_batches:
            yield pa.concat_batches(link_batches)


def _find_links_in_tile(tile: pa.RecordBatch, threshold: float) -> pa.RecordBatch:
    """Return one row per vector with new neighbors. A pair counts only in the first hash table where it collides."""
    matrix = _to_scaled_matrix(tile["embedding"])
    part = tile["part"].to_numpy()
    low_part, high_part = (tile[name][0].as_py() for name in TILE_KEY)
    low_idx = np.flatnonzero(part == low_part)
    high_idx = np.flatnonzero(part == high_part)
    norms = np.linalg.norm(matrix, axis=1)
    is_similar = (
        matrix[low_idx] @ matrix[high_idx].T / np.outer(norms[low_idx], norms[high_idx])
        >= threshold
    )
    left, right = np.nonzero(
        np.triu(is_similar, 1) if low_part == high_part else is_similar
    )
    left, right = low_idx[left], high_idx[right]
    for prev_signatures in (
        tile["signatures"].flatten().to_numpy().reshape(len(tile), -1).T
    ):
        is_new = prev_signatures[left] != prev_signatures[right]
        left, right = left[is_new], right[is_new]

    copies = tile["copies"].to_numpy()
    nodes = tile["node"].to_numpy()
    neighbor_counts = np.bincount(left, copies[right], len(tile)) + np.bincount(
        right, copies[left], len(tile)
    )
    columns = [
        nodes,
        neighbor_counts.astype(np.int64),
        find_component_roots(nodes, left, right),
    ]
    return pa.record_batch(columns, ["node", "partners", "other"]).filter(
        neighbor_counts > 0
    )
