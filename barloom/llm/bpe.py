"""Byte-level byte-pair encoding (BPE) that encodes each distinct word in the corpus only once.

Encoding has three steps:

1. Texts are split into words and dictionary-encoded, one block at a time. A block stores its distinct words and the
   dictionary index (slot) of each word in each text, so a frequent word is stored once per block, not per occurrence.
2. The blocks' words are shuffled by hash. Each distinct word is encoded once, and its token ids are sent back to every
   block that contains it.
3. The token ids are joined to their block and reassembled in text order. The slot arrays are never shuffled.

Decoding is a map-side lookup in a broadcast table of token bytes, indexed by token id.
"""

from __future__ import annotations

import base64
import heapq
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import accumulate, chain, count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce

from barloom.llm.arrays import (
    iter_group_indices,
    hash_values,
    serialize_batch,
    release_arrow_memory,
    find_run_starts,
    deserialize_batch,
)
from barloom.llm.pretokens import Splitter
from barloom.llm.texts import MEGABYTE, arrow_batch_size, slice_by_bytes, sanitize_text
from barloom.operators.partitioning import repartition_across_cores
from barloom.session import get_partition_count
from barloom.sources.scratch import materialize_bucketed

# The published pre-tokenization pattern of the 50,000-token byte-level vocabulary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MAX_VOCABULARY_BYTES = 64 * MEGABYTE

# Words and token ids are shuffled as concatenated values plus lengths, which compress far better than offsets.
_WORDS = pa.schema({"lengths": pa.list_(pa.int32()), "joined": pa.binary()})
_IDS = pa.schema({"lengths": pa.list_(pa.int32()), "joined": pa.list_(pa.int32())})
_IDS_AT_ONCE, _TEXTS_AT_ONCE = 1 << 18, 128
# With more buckets, a block would have too few words per bucket to batch efficiently.
_FEWEST_WORD_BUCKETS = 64
_MOST_WORD_BUCKETS = 32_768
_MAX_FILE_BUCKETS = 100_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Read the token-to-id mapping from a driver-local file with a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in filter(None, map(bytes.split, lines))
        }


def encode(
    documents_df: DataFrame,
    ranks: Mapping[bytes, int],
    pattern: str = SPLIT_PATTERN,
    block_bytes: int = 16 * MEGABYTE,
    with_decoded: bool = False,
) -> DataFrame:
    """Tokenize rows of ``doc_id`` and ``text``, returning ``doc_id`` and the token ``ids`` for each.

    Each match of ``pattern``, using tiktoken's Unicode tables, is encoded independently, and there are no special
    tokens. ``ranks`` must contain all 256 bytes and fit in ``MAX_VOCABULARY_BYTES``. A task holds one block of about
    ``block_bytes`` of text, or the distinct words of one bucket; there are four buckets per shuffle partition, within
    fixed bounds. ``with_decoded`` adds the column that ``decode`` would produce, without a second Python worker.

    Null and empty texts produce no ids. A text longer than a block gets its own block, and words can be any length.
    Merges of equal rank are applied leftmost first. Duplicate rows and rows with a null id each produce a result. Other
    columns are ignored, and empty input produces empty output.
    """
    spark = documents_df.sparkSession
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "a byte-level vocabulary needs a token for each of the 256 bytes"
        )
    splitter = Splitter(pattern)
    broadcast_ranks = spark.sparkContext.broadcast(_validate_vocabulary_size(ranks))

    def encode_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _encode_words(batches, broadcast_ranks.value)

    doc_id_ddl = f"doc_id {documents_df.schema['doc_id'].dataType.simpleString()}"
    num_word_buckets = min(
        max(_FEWEST_WORD_BUCKETS, 4 * get_partition_count(spark)), _MOST_WORD_BUCKETS
    )
    split_df = documents_df.select("doc_id", sanitize_text().alias("text")).mapInArrow(
        partial(
            _split_blocks,
            splitter=splitter,
            block_bytes=block_bytes,
            buckets=num_word_buckets,
        ),
        f"block bigint, {doc_id_ddl}, slots array<int>, routes array<int>, bucket bigint, words binary",
    )
    with arrow_batch_size(spark, block_bytes):
        split_df = materialize_bucketed(
            split_df,
            "words",
            "block",
            min(get_partition_count(spark), _MAX_FILE_BUCKETS),
            compression="zstd",
        )

    words_df = repartition_across_cores(
        split_df.filter("bucket IS NOT NULL").select("bucket", "block", "words"),
        "bucket",
    )
    encoded_df = words_df.groupBy("bucket").applyInArrow(
        encode_bucket, "block bigint, bucket bigint, encoded binary"
    )
    slots_df = split_df.filter("bucket IS NULL").select(
        "block", "doc_id", "slots", "routes"
    )
    cogrouped = slots_df.groupBy("block").cogroup(encoded_df.groupBy("block"))
    if not with_decoded:
        return cogrouped.applyInArrow(_assemble_ids, f"{doc_id_ddl}, ids array<int>")
    decode_table = spark.sparkContext.broadcast(_build_decode_table(ranks))

    def assemble_and_decode(block: pa.Table, answers: pa.Table) -> pa.Table:
        docs = _assemble_ids(block, answers)
        return docs.append_column(
            "decoded",
            [_decode_token_ids(ids, decode_table.value) for ids in docs["ids"].chunks],
        )

    return cogrouped.applyInArrow(
        assemble_and_decode, f"{doc_id_ddl}, ids array<int>, decoded binary"
    )


def decode(encoded_df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Replace the ``ids`` column with ``decoded``, the concatenated token bytes, without a shuffle.

    Null and empty lists decode to empty bytes, and a list with a null or unknown id decodes to null. Duplicate rows
    each produce a result. Other columns are kept, except an existing ``decoded``. Empty input produces empty output.
    """
    decode_table = encoded_df.sparkSession.sparkContext.broadcast(
        _build_decode_table(_validate_vocabulary_size(ranks))
    )

    @arrow_udf("binary")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        return _decode_token_ids(id_lists, decode_table.value)

    return (
        encoded_df.drop("decoded")
        .withColumn("decoded", decode_ids(coalesce("ids", array())))
        .drop("ids")
    )


def merge_word(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Return a word's token ids by merging adjacent subwords, lowest rank first, until no pair forms a token."""
    if word in ranks:
        return [ranks[word]]
    size, get_rank = len(word), ranks.get
    heap = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(word[i : i + 2])) is not None
    ]
    heapq.heapify(heap)
    # Subwords are indexed by start offset. An end of -1 marks one that was merged into its left neighbour.
    ends = list(range(1, size + 2))
    prev_starts = list(range(-1, size))
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = ends[start]
        if middle < 0 or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, -1, start
        if start > 0 and (rank := get_rank(word[prev_starts[start] : end])) is not None:
            heapq.heappush(heap, (rank, prev_starts[start], end))
        if end < size and (rank := get_rank(word[start : ends[end]])) is not None:
            heapq.heappush(heap, (rank, start, ends[end]))
    ids, start = [], 0
    while start < size:
        ids.append(ranks[word[start : ends[start]]])
        start = ends[start]
    return ids


def _validate_vocabulary_size(ranks: Mapping[bytes, int]) -> dict[bytes, int]:
    """Check that the vocabulary is small enough to broadcast and return it as a dict."""
    size = sum(len(token) + 32 for token in ranks)
    if size > MAX_VOCABULARY_BYTES:
        raise ValueError(
            f"the vocabulary takes {size} bytes, more than {MAX_VOCABULARY_BYTES}"
        )
    return dict(ranks)


def _split_blocks(
    batches: Iterator[pa.RecordBatch],
    splitter: Splitter,
    block_bytes: int,
    buckets: int,
) -> Iterator[pa.RecordBatch]:
    block_ids = count(TaskContext.get().partitionId() << 32)
    for batch in batches:
        types = (
            pa.int64(),
            batch["doc_id"].type,
            pa.list_(pa.int32()),
            pa.list_(pa.int32()),
            pa.int64(),
            pa.binary(),
        )
        schema = pa.schema(
            zip(("block", "doc_id", "slots", "routes", "bucket", "words"), types)
        )
        for row_slice, block_id in zip(
            slice_by_bytes(batch["text"], block_bytes), block_ids
        ):
            for columns in _split_block(batch[row_slice], splitter, buckets):
                size = len(next(iter(columns.values())))
                columns["block"] = np.full(size, block_id)
                yield pa.record_batch(
                    [
                        columns.get(field.name, pa.nulls(size, field.type))
                        for field in schema
                    ],
                    schema,
                )


def _split_block(
    docs: pa.RecordBatch, splitter: Splitter, buckets: int
) -> Iterator[dict]:
    """Yield a row of word slots per document, one row mapping slots to buckets, and a row of words per bucket."""
    word_to_slot = defaultdict(count().__next__)
    slots = [
        np.fromiter(map(word_to_slot.__getitem__, words), np.int32)
        for words in splitter.words(docs["text"])
    ]
    yield {"doc_id": docs["doc_id"], "slots": slots}

    words = np.array([word.encode() for word in word_to_slot], object)
    bucket_ids = (hash_values(words) % buckets).astype(np.int32)
    yield {"routes": [bucket_ids]}
    words_by_bucket = {
        bucket: words[indices].tolist()
        for bucket, indices in iter_group_indices(bucket_ids)
    }
    payloads = [
        serialize_batch(
            pa.record_batch([[list(map(len, group))], [b"".join(group)]], _WORDS)
        )
        for group in words_by_bucket.values()
    ]
    yield {"bucket": list(words_by_bucket), "words": payloads}


def _encode_words(
    batches: Iterator[pa.RecordBatch], ranks: Mapping[bytes, int]
) -> Iterator[pa.RecordBatch]:
    """Encode each block's words in one bucket, caching token ids across blocks."""
    cache: dict[bytes, list[int]] = {}

    def encode_payload(payload: pa.Scalar) -> bytes:
        lengths, word_bytes = (
            column[0].as_py() for column in deserialize_batch(payload, _WORDS)
        )
        words = [
            word_bytes[start:end]
            for start, end in pairwise(accumulate(lengths, initial=0))
        ]
        cache.update(
            (word, merge_word(word, ranks)) for word in words if word not in cache
        )
        ids = [cache[word] for word in words]
        return serialize_batch(
            pa.record_batch(
                [[list(map(len, ids))], [list(chain.from_iterable(ids))]], _IDS
            )
        )

    for batch in batches:
        encoded = pa.array(map(encode_payload, batch["words"]), pa.binary())
        yield batch.select(["block", "bucket"]).append_column("encoded", encoded)


def _assemble_ids(block: pa.Table, answers: pa.Table) -> pa.Table:
    """Assemble the token ids of each document in a block, in text order, from the encoded words in ``answers``."""
    release_arrow_memory()
    encoded = pa.Table.from_batches(
        [
            deserialize_batch(payload, _IDS)
            for payload in answers.sort_by("bucket")["encoded"]
        ],
        _IDS,
    )
    lengths, flat_ids = (pc.list_flatten(column).combine_chunks() for column in encoded)
    id_lists = pa.ListArray.from_arrays(
        _lengths_to_offsets(lengths.to_numpy()), flat_ids
    )
    bucket_ids = pc.list_flatten(block["routes"]).to_numpy()
    ids_by_slot = id_lists.take(np.argsort(np.argsort(bucket_ids, kind="stable")))

    def assemble_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        docs = batch.filter(batch["slots"].is_valid())
        ids_by_position = ids_by_slot.take(docs["slots"].flatten())
        offsets = ids_by_position.offsets.take(
            _lengths_to_offsets(docs["slots"].value_lengths().to_numpy())
        )
        return pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "ids": pa.ListArray.from_arrays(offsets, ids_by_position.values),
            }
        )

    # Small batches avoid copying the whole result at once, here or in the executor.
    return pa.Table.from_batches(
        list(filter(len, map(assemble_batch, block.to_batches(_TEXTS_AT_ONCE))))
    )


def _build_decode_table(ranks: Mapping[bytes, int]) -> pa.Array:
    """Build an array of token bytes indexed by id, with nulls for unused ids and a trailing null sentinel."""
    id_to_token = {token_id: token for token, token_id in ranks.items()}
    return pa.array(map(id_to_token.get, range(max(id_to_token) + 2)), pa.binary())


def _decode_token_ids(id_lists: pa.Array, decode_table: pa.Array) -> pa.Array:
    starts = find_run_starts(id_lists.offsets.to_numpy()[:-1] // _IDS_AT_ONCE).tolist()
    chunks = (id_lists[start:end] for start, end in pairwise([*starts, len(id_lists)]))
    return pa.concat_arrays(
        [_concat_token_bytes(chunk, decode_table) for chunk in chunks]
    )


def _concat_token_bytes(id_lists: pa.Array, decode_table: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    unknown_id = len(decode_table) - 1
    tokens = decode_table.take(
        np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
    )
    return pc.binary_join(
        pa.ListArray.from_arrays(
            _lengths_to_offsets(id_lists.value_lengths().to_numpy()), tokens
        ),
        b"",
    )


def _lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    return np.append(0, np.cumsum(lengths)).astype(np.int32)
