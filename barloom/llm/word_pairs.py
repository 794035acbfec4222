"""Adjacent word pairs (bigrams), partitioned over a square grid of blocks.

Words are identified by a 64-bit hash. A pair's first word, the context, determines its grid row and its second word
determines its column, so even the most frequent word is spread over a whole row or column. Per-word data is partitioned
into as many shards as there are blocks. Blocks and shards exchange compressed batches of rows.

On a large grid, a chunk of text would yield only a few pairs per block. In that case pairs are first shuffled to square
block groups, where pairs from many chunks are rebatched. Each block receives the same pairs either way.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from barloom.llm.arrays import (
    iter_group_indices,
    hash_values,
    compress_integers,
    find_run_starts,
    sorted_distinct,
    deserialize_batch,
    unpack_numbers,
)
from barloom.llm.texts import MEGABYTE, TokenizedTexts, slice_by_bytes

TEXT_BATCH_BYTES = 10 * MEGABYTE
BLOCK_SCHEMA = "block bigint, tokens bigint, words binary, keys binary, counts binary"

_MAX_UNMERGED_PAIRS = 1_000_000
# Maximum grid side length at which pairs are shuffled directly to their blocks.
_MAX_DIRECT_GRID_SIZE = 64


@dataclass(frozen=True)
class SortedPairs:
    """Sorted word pairs of one block.

    Attributes:
        words: distinct word hashes in these pairs, in ascending order.
        keys: one key per pair, in ascending order, encoded as ``context_idx * len(words) + word_idx``.
    """

    words: np.ndarray
    keys: np.ndarray

    @classmethod
    def read(cls, rows: pa.Table | pa.RecordBatch, row_idx: int = 0) -> SortedPairs:
        """Deserialize pairs from a row containing the columns produced by ``packed``."""
        return cls(
            *(
                np.cumsum(unpack_numbers(rows[name][row_idx]))
                for name in ("words", "keys")
            )
        )

    def packed(self) -> dict[str, bytes]:
        """Serialize the pairs to delta-encoded, compressed column values."""
        return {
            name: compress_integers(np.diff(values, prepend=0))
            for name, values in vars(self).items()
        }

    def places(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices into ``words`` of each pair's context and word."""
        return np.divmod(self.keys, len(self.words))


@dataclass(frozen=True)
class UnsortedPairs:
    """Unordered word pairs, stored as context and word indices into the sorted ``words`` array."""

    words: np.ndarray
    context: np.ndarray
    word: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array) -> tuple[UnsortedPairs, np.ndarray]:
        """Pair each token with its predecessor, and return the pairs with the index of each one's text.

        Texts are ASCII-lowercased and split on ASCII whitespace, with one end-of-text token each. That token also
        serves as the context of a text's first token.
        """
        tokens = TokenizedTexts.of(pc.ascii_lower(texts))
        hashes = hash_values(
            tokens.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        ).view(np.int64)
        words, ranks = np.unique(hashes, return_inverse=True)
        word_idx = ranks.astype(np.int32)[tokens.slots]
        return cls(words, np.roll(word_idx, 1), word_idx), tokens.owners

    @classmethod
    def of_parts(cls, parts: Sequence[SortedPairs]) -> UnsortedPairs:
        """Concatenate the pairs of several parts in order, over a merged vocabulary."""
        words = sorted_distinct([pairs.words for pairs in parts])
        indices = [
            np.searchsorted(words, pairs.words).astype(np.int32).take(pairs.places())
            for pairs in parts
        ]
        return cls(words, *np.concatenate(indices, axis=1))

    def by_block(
        self, side: int, square: int = 1
    ) -> Iterator[tuple[int, SortedPairs, np.ndarray]]:
        """Yield each block's id, its sorted pairs and their original indices.

        If ``square`` is above 1, yield ``square`` x ``square`` block groups instead, identified by their first block.
        """
        grid_coords = (self.words % side // square * square).astype(np.int32)
        local_idx = np.empty(len(self.words), np.int64)
        for block, pair_idx in iter_group_indices(
            grid_coords[self.context] * side + grid_coords[self.word]
        ):
            context_idx = self.context[pair_idx]
            word_idx = self.word[pair_idx]
            used_idx = sorted_distinct([context_idx, word_idx])
            local_idx[used_idx] = np.arange(len(used_idx))
            keys = local_idx[context_idx] * len(used_idx) + local_idx[word_idx]
            order = np.argsort(keys)
            yield block, SortedPairs(self.words[used_idx], keys[order]), pair_idx[order]


def get_block_group_size(side: int) -> int:
    """Return the side length of the intermediate block groups, or 1 if pairs are shuffled directly to their blocks."""
    return 1 if side <= _MAX_DIRECT_GRID_SIZE else isqrt(side)


def shuffle_by_block_group(
    rows: DataFrame, key: str, rebatch: Callable[[pa.RecordBatch], Iterable[dict]]
) -> DataFrame:
    """Shuffle rows by the block group id in column ``key`` and apply ``rebatch`` to size-bounded chunks."""

    def rebatch_in_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_bytes(batch["keys"], 2 * MEGABYTE):
                yield pa.RecordBatch.from_pylist(list(rebatch(batch[chunk])))

    return (
        rows.hint("rebalance", key)
        .sortWithinPartitions(key)
        .mapInArrow(rebatch_in_chunks, rows.schema)
    )


def count_pairs(texts_df: DataFrame, side: int) -> DataFrame:
    """Count the word pairs in the ``text`` column, returning one ``BLOCK_SCHEMA`` row per non-empty block."""
    group_size = get_block_group_size(side)
    counts_df = texts_df.select("text").mapInArrow(
        partial(_count_batch_pairs, side=side, square=group_size), BLOCK_SCHEMA
    )
    if group_size > 1:
        counts_df = shuffle_by_block_group(
            counts_df, "block", partial(_reaggregate_by_block, side=side)
        )
    return counts_df.groupBy("block").applyInArrow(_merge_counts, BLOCK_SCHEMA)


def get_distinct_words(rows: pa.Table) -> np.ndarray:
    """Return the distinct word hashes of the pairs in ``rows``, in ascending order."""
    return sorted_distinct(
        [np.cumsum(unpack_numbers(words)) for words in rows["words"]]
    )


def align_replies(
    words: np.ndarray, replies: pa.Table, schema: pa.Schema, num_shards: int
) -> pa.RecordBatch:
    """Deserialize the ``reply`` from each ``shard`` and reorder the rows to line up with a block's ``words``."""
    rows = pa.concat_batches(
        [
            deserialize_batch(reply, schema)
            for reply in replies.sort_by("shard")["reply"]
        ]
    )
    row_idx = np.empty(len(words), np.int64)
    row_idx[
        np.concatenate(
            [word_idx for _, word_idx in iter_group_indices(words % num_shards)]
        )
    ] = np.arange(len(words))
    return rows.take(row_idx)


def _count_batch_pairs(
    batches: Iterable[pa.RecordBatch], side: int, square: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_by_bytes(batch["text"], TEXT_BATCH_BYTES):
            blocks = UnsortedPairs.of_texts(batch["text"][chunk])[0].by_block(
                side, square
            )
            rows = [
                _row(block, *_sum_pair_counts(pairs, np.ones_like(pairs.keys)))
                for block, pairs, _ in blocks
            ]
            yield pa.RecordBatch.from_pylist(rows)


def _reaggregate_by_block(rows: pa.RecordBatch, side: int) -> Iterator[dict]:
    combined = UnsortedPairs.of_parts(
        [SortedPairs.read(rows, row_idx) for row_idx in range(len(rows))]
    )
    counts = np.concatenate(list(map(unpack_numbers, rows["counts"])))
    return (
        _row(block, *_sum_pair_counts(pairs, counts[pair_idx]))
        for block, pairs, pair_idx in combined.by_block(side)
    )


def _merge_counts(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge one block's partial counts incrementally, so that memory scales with its number of distinct pairs."""
    pending = []
    remaining_capacity = _MAX_UNMERGED_PAIRS
    for batch in batches:
        for row_idx, counts in enumerate(map(unpack_numbers, batch["counts"])):
            if remaining_capacity < 0:
                pending = [_merged(pending)]
                remaining_capacity = max(_MAX_UNMERGED_PAIRS, len(pending[0][1]) // 2)
            pending.append((SortedPairs.read(batch, row_idx), counts))
            remaining_capacity -= len(counts)
    yield pa.RecordBatch.from_pylist([_row(key[0].as_py(), *_merged(pending))])


def _merged(
    partial_counts: Sequence[tuple[SortedPairs, np.ndarray]],
) -> tuple[SortedPairs, np.ndarray]:
    combined = UnsortedPairs.of_parts([pairs for pairs, _ in partial_counts])
    words = combined.words
    keys = combined.context.astype(np.int64) * len(combined.words) + combined.word
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    counts = np.concatenate([counts for _, counts in partial_counts])[order]
    return _sum_pair_counts(SortedPairs(words, keys), counts)


def _sum_pair_counts(
    pairs: SortedPairs, counts: np.ndarray
) -> tuple[SortedPairs, np.ndarray]:
    run_starts = find_run_starts(pairs.keys)
    return SortedPairs(pairs.words, pairs.keys[run_starts]), np.add.reduceat(
        counts, run_starts
    )


def _row(block: int, pairs: SortedPairs, counts: np.ndarray) -> dict:
    return {
        "block": block,
        "tokens": counts.sum(),
        **pairs.packed(),
        "counts": compress_integers(counts),
    }
