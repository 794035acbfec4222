"""SimHash near-duplicate detection, using the codewords of a covering code as anchors (blocking keys).

Every bit string lies within the covering radius of some codeword, its home anchor. If each fingerprint is replicated to
all codewords within that radius plus the distance threshold, any two within the threshold are co-located at the home
anchor of either.

No code over all 64 bits gives both a low replication factor and small buckets. The fingerprint is therefore split into
enough segments that two matching fingerprints differ by at most one bit in some segment, and each segment is covered by
a Hamming code, whose covering radius is 1. A threshold of three bits gives two segments, 2**26 anchors per segment, and
at most 32 copies of a fingerprint. No match is missed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, struct

from barloom.llm.arrays import rebatch_by_group
from barloom.llm.components import label_components, find_component_roots
from barloom.llm.shuffles import TILE_KEY, salted_left_join, staged, split_into_tiles
from barloom.llm.texts import map_text_batches
from barloom.sources.scratch import release

_SEED = 42
_SHINGLES_AT_ONCE = 1 << 16
_ANCHOR = ("segment", "anchor")


def near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    part_rows: int = 1024,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``group_key`` for each (``doc_id``, ``text``) row.

    Fingerprints match if their Hamming distance is at most ``max_distance``. ``component_id`` is the smallest id in a
    document's connected component, including its own. ``group_key`` is the component's smallest fingerprint, which
    identifies it even when ids are null or duplicated. Fingerprints are deduplicated before the search, and an anchor
    with more than ``part_rows`` fingerprints is compared in tiles.

    Null and blank texts have fingerprint 0 and are matched normally. Texts are never truncated. Duplicate rows each get
    a result, and a shared id does not create a match. Rows with a null id are matched normally, and a component of only
    such rows has a null ``component_id``. Other columns are dropped unless listed in ``carry``. Empty input produces
    empty output.
    """
    if not 0 <= max_distance <= 15:
        raise ValueError(f"max_distance must be from 0 to 15, got {max_distance}")
    passthrough = struct("doc_id", *carry).alias("given")
    fingerprints_df = staged(
        documents.select(passthrough, fingerprint(shingle_words).alias("fingerprint")),
        "fingerprints",
    )
    agg_exprs = F.min("given.doc_id").alias("id"), count("*").alias("copies")
    distinct_df = staged(
        fingerprints_df.groupBy("fingerprint").agg(*agg_exprs), "distinct-fingerprints"
    )

    tiled_df = split_into_tiles(
        explode_anchors(distinct_df.select("fingerprint"), max_distance),
        _ANCHOR,
        "fingerprint",
        part_rows,
    )
    sorted_df = tiled_df.repartition(*_ANCHOR, *TILE_KEY).sortWithinPartitions(
        *_ANCHOR, *TILE_KEY, desc("home")
    )
    edges_df = sorted_df.mapInArrow(
        partial(_compare_at_anchors, max_distance=max_distance),
        "node bigint, other bigint",
    )
    nodes_df = distinct_df.withColumn("node", col("fingerprint"))
    components_df = label_components(nodes_df, edges_df)

    groups_df = nodes_df.join(components_df, "node", "left").filter(
        "copies > 1 OR root IS NOT NULL"
    )
    groups_df = staged(
        groups_df.selectExpr(
            "fingerprint", "root", "coalesce(component, id) AS component"
        ),
        "groups",
    )
    release(distinct_df, components_df)
    return salted_left_join(
        fingerprints_df, groups_df, "fingerprint", col("given")
    ).select(
        "given.doc_id",
        "fingerprint",
        coalesce("component", "given.doc_id").alias("component_id"),
        coalesce("root", "fingerprint").alias("group_key"),
        *(f"given.{name}" for name in carry),
    )


def fingerprint(shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of the ``text`` column.

    Text is ASCII-lowercased and split on ASCII whitespace. A bit is set if it is set in the XXH64 of more than half of
    the shingles, counting duplicates. A text with fewer than ``shingle_words`` words forms a single shingle.
    """
    if shingle_words < 1:
        raise ValueError(f"shingle_words must be positive, got {shingle_words}")

    def hash_texts(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _simhash(text, shingle_words)
            for text in texts.cast(pa.large_binary()).to_pylist()
        )
        return pa.array(np.frombuffer(packed, np.int64))

    return map_text_batches(hash_texts, "bigint")


def _simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_AT_ONCE):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_AT_ONCE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def explode_anchors(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Replicate each row to every ``anchor`` within two bits of each ``segment``; ``home`` flags the nearest anchor.

    With bit positions numbered from 1, a bit string's syndrome is the XOR of the positions of its set bits, and the
    codewords are the strings with syndrome 0. Flipping positions p and p XOR syndrome therefore gives a codeword,
    where position 0 means no flip.
    """
    num_segments = max_distance // 2 + 1
    segment_width = 64 // num_segments
    parity_bits = (segment_width + 1).bit_length() - 1
    code_length = 2**parity_bits - 1
    parity_masks = (
        sum(1 << bit for bit in range(code_length) if (bit + 1) >> i & 1)
        for i in range(parity_bits)
    )
    syndrome_expr = " + ".join(
        f"(bit_count(bits & {mask}L) & 1) * {1 << i}"
        for i, mask in enumerate(parity_masks)
    )
    segment_exprs = ", ".join(
        f"shiftrightunsigned(fingerprint, {i * segment_width}) & {2**code_length - 1}L"
        for i in range(num_segments)
    )
    flip_exprs = (
        f"shiftrightunsigned(shiftleft(1L, {position}), 1)"
        for position in ("flip", "flip ^ syndrome")
    )
    return (
        fingerprints_df.selectExpr(
            "*", f"posexplode(array({segment_exprs})) AS (segment, bits)"
        )
        .selectExpr("*", f"{syndrome_expr} AS syndrome")
        .selectExpr("*", f"explode(sequence(0, {code_length})) AS flip")
        .filter("flip > (flip ^ syndrome) OR flip = syndrome")
        .selectExpr(
            *fingerprints_df.columns,
            "segment",
            f"bits ^ {' ^ '.join(flip_exprs)} AS anchor",
            "flip = syndrome AS home",
        )
    )


def _compare_at_anchors(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield at most one edge per row, giving the same connected components as the full set of matching pairs.

    Rows flagged ``home`` sort first in each tile, and only those are compared with the rows that follow them.
    """
    for batch, group_starts in rebatch_by_group(batches, (*_ANCHOR, *TILE_KEY)):
        nodes = batch["fingerprint"].to_numpy()
        fingerprints = nodes.view(np.uint64)
        group_sizes = np.diff(group_starts, append=len(batch))
        group_ends = np.repeat(group_starts + group_sizes, group_sizes)
        active = np.flatnonzero(batch["home"].to_numpy(zero_copy_only=False))
        pairs = []
        for offset in range(1, group_sizes.max()):
            active = active[active + offset < group_ends[active]]
            matches = active[
                np.bitwise_count(fingerprints[active] ^ fingerprints[active + offset])
                <= max_distance
            ]
            pairs.append((matches, matches + offset))
        if pairs:
            roots = find_component_roots(nodes, *np.concatenate(pairs, axis=1))
            yield pa.record_batch({"node": nodes, "other": roots}).filter(
                roots != nodes
            )
