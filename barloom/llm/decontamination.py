"""Detect benchmark contamination in documents using SimHash over sliding windows.

A weighted SimHash is computed for each window whose word count matches that of a benchmark item. Fingerprints are split
into blocks for multi-index hashing: two fingerprints within the Hamming radius differ by at most radius / blocks bits
in at least one block. Indexing each item's blocks and their near variants therefore finds every item within the radius.
Each candidate is then verified by the exact weighted Jaccard similarity of the shingles.

A window that shares too few shingles with the benchmark cannot pass verification, so it is not fingerprinted.
Likewise, when a benchmark is too large for one index, the corpus is prefiltered to texts that have a window with enough
shared shingles. The corpus is scanned once, regardless of benchmark size.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barloom.llm.arrays import combine, hash_values, ranges
from barloom.llm.shuffles import staged
from barloom.llm.texts import map_text_batches, sanitize_text
from barloom.sources.scratch import release

_WORD = re.compile(r"[^\W_]+")
_BLOCK_BITS, _BLOCKS = 13, 5
_FILTER_BITS, _SIEVE_BITS = 24, 28
_WINDOW_BATCH_SIZE = 1 << 16
_FINGERPRINT_BATCH_SIZE = 2048
_MATCH_SCHEMA = "start int, end int, distance int, similarity double"


@dataclass(frozen=True)
class LeakSettings:
    """Match thresholds and batch limits for benchmark leak detection.

    Attributes:
        shingle_words: number of words per shingle. A shorter item is treated as a single shingle.
        min_similarity: minimum weighted Jaccard similarity between a window and an item.
        radius: maximum Hamming distance between their fingerprints. A similarity of 0.8 corresponds to about 10 bits.
        items_per_pass: together with ``characters_per_pass``, limits the size of the index sent to every executor.
            A larger benchmark requires multiple passes over the candidate documents.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 14
    items_per_pass: int = 10_000
    characters_per_pass: int = 4_000_000

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or self.radius < 0
            or not 0 < self.min_similarity <= 1
        ):
            raise ValueError(
                f"shingles need a word, and the radius and the similarity must be in range: {self}"
            )


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return ``doc_id``, ``item_id`` and the best-matching window for each benchmark item found in each document.

    A window is described by its ``start`` and ``end`` in code points, Hamming ``distance`` and ``similarity``. Ties go
    to the earliest window. Words are alphanumeric runs, compared case-insensitively. Shingles are weighted by the byte
    length of their words, which downweights runs of short common words. The documents are not shuffled.

    Null or empty texts and items never match, and texts are never truncated. A text with fewer words than an item is
    treated as a single window. Duplicate documents and documents with a null id each produce their own rows; duplicate
    items count once. Other columns are ignored. The result is empty if either input is empty.
    """
    spark = documents.sparkSession
    texts_df = documents.select("doc_id", sanitize_text().alias("text"))
    items_df = staged(
        benchmark.select("item_id", sanitize_text().alias("text")).distinct(),
        "benchmark",
    )
    num_items, num_chars = items_df.selectExpr(
        "count(*)", "coalesce(sum(length(text)), 0)"
    ).first()
    if num_items > settings.items_per_pass or num_chars > settings.characters_per_pass:
        texts_df = _filter_candidates(texts_df, items_df, settings)
    id_schema = StructType(
        [texts_df.schema["doc_id"], items_df.schema["item_id"]]
    ).toNullable()
    schema = StructType([*id_schema, *StructType.fromDDL(_MATCH_SCHEMA)])
    leak_dfs = [
        _search_item_batch(texts_df, batch, settings, schema)
        for batch in _iter_item_batches(items_df, settings)
    ]
    release(texts_df, items_df)
    return (
        reduce(DataFrame.union, leak_dfs)
        if leak_dfs
        else spark.createDataFrame([], schema)
    )


def _filter_candidates(
    texts_df: DataFrame, items_df: DataFrame, settings: LeakSettings
) -> DataFrame:
    prefilter = ShingleBitmapFilter(
        (item.text for item in items_df.toLocalIterator()), settings
    )
    may_leak = map_text_batches(
        lambda batch: pa.array(map(prefilter.may_leak, batch.to_pylist()), pa.bool_()),
        "boolean",
    )
    return staged(texts_df.where(may_leak), "suspects")


def _iter_item_batches(
    items_df: DataFrame, settings: LeakSettings
) -> Iterator[list[Row]]:
    batch, num_chars = [], 0
    for item in items_df.toLocalIterator():
        batch.append(item)
        num_chars += len(item.text)
        if (
            len(batch) >= settings.items_per_pass
            or num_chars >= settings.characters_per_pass
        ):
            yield batch
            batch, num_chars = [], 0
    if batch:
        yield batch


def _search_item_batch(
    texts_df: DataFrame,
    items: Sequence[Row],
    settings: LeakSettings,
    schema: StructType,
) -> DataFrame:
    items_by_width: dict[int, list[Row]] = {}
    for item in items:
        items_by_width.setdefault(
            min(settings.shingle_words, len(words_of(item.text))), []
        ).append(item)
    indexes = [
        ItemIndex(group, width, settings)
        for width, group in items_by_width.items()
        if width
    ]
    arrow_schema = to_arrow_schema(schema)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaks = [
                dict(zip(arrow_schema.names, (doc_id.as_py(), *leak)))
                for doc_id, text in zip(batch["doc_id"], batch["text"])
                for leak in _find_leaks_in_text(text.as_py(), indexes)
            ]
            yield pa.RecordBatch.from_pylist(leaks, arrow_schema)

    return staged(texts_df.mapInArrow(search_partition, schema), "leaks")


def words_of(text: str) -> list[bytes]:
    """Tokenize text into case-folded, UTF-8 encoded words."""
    return " ".join(_WORD.findall(text)).casefold().encode().split()


def hash_shingles(words: Sequence[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and weight of each shingle of ``width`` words."""
    word_hashes = hash_values(words)
    lengths = np.fromiter(map(len, words), np.int64)
    slices = [
        slice(offset, max(len(words) - width + 1, 0) + offset)
        for offset in range(width)
    ]
    return reduce(combine, (word_hashes[s] for s in slices)), sum(
        lengths[s] for s in slices
    )


def window_fingerprints(
    shingles: np.ndarray, weights: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute the SimHash of each shingle range using prefix sums of the weighted votes for each bit."""
    low, high = starts.min(), ends.max()
    signs = (
        np.unpackbits(shingles[low:high].view(np.uint8)).reshape(-1, 64).view(np.int8)
        * 2
        - 1
    )
    prefix_sums = np.zeros((high - low + 1, 64), np.int64)
    np.cumsum(signs * weights[low:high, None], axis=0, out=prefix_sums[1:])
    return np.packbits(prefix_sums[ends - low] > prefix_sums[starts - low]).view(
        np.uint64
    )


def _find_leaks_in_text(text: str, indexes: Sequence[ItemIndex]) -> Iterator[tuple]:
    words, spans = words_of(text), None
    for index in indexes:
        for item_idx, (
            similarity,
            first_word,
            last_word,
            distance,
        ) in index.best_windows(words).items():
            spans = spans or [match.span() for match in _WORD.finditer(text)]
            yield index.item_ids[item_idx], spans[first_word][0], spans[last_word][
                1
            ], distance, similarity


class ShingleBitmapFilter:
    """A fixed-size 32 MB bitmap filter of item shingles. The false positive rate rises as the bitmap fills."""

    def __init__(self, items: Iterable[str], settings: LeakSettings) -> None:
        self.min_similarity = settings.min_similarity
        self.bitmap = np.zeros(1 << _SIEVE_BITS - 3, np.uint8)
        self.lightest: dict[int, int] = {}
        for words in filter(None, map(words_of, items)):
            width = min(settings.shingle_words, len(words))
            shingles, weights = hash_shingles(words, width)
            np.bitwise_or.at(self.bitmap, *self._places(shingles))
            self.lightest[width] = min(
                int(weights.sum()), self.lightest.get(width, np.inf)
            )

    def may_leak(self, text: str) -> bool:
        """Return False only if no window of the text can reach the similarity threshold for any item."""
        words = words_of(text)
        return any(
            self._has_window(*hash_shingles(words, width), weight)
            for width, weight in self.lightest.items()
        )

    def _has_window(
        self, shingles: np.ndarray, weights: np.ndarray, min_item_weight: int
    ) -> bool:
        """Check whether any window's bitmap hits reach the required share of both its weight and ``min_item_weight``."""
        byte_idx, bit_mask = self._places(shingles)
        hit_cumsum = np.append(
            0, np.cumsum(weights * (self.bitmap[byte_idx] & bit_mask > 0))
        )
        surplus = hit_cumsum - self.min_similarity * np.append(0, np.cumsum(weights))
        # Allow a weight tolerance of 0.5 for rounding error.
        last_start = (
            np.searchsorted(
                hit_cumsum,
                hit_cumsum - self.min_similarity * min_item_weight + 0.5,
                "right",
            )
            - 1
        )
        return bool(
            (
                (last_start >= 0)
                & (surplus + 0.5 >= np.minimum.accumulate(surplus)[last_start])
            ).any()
        )

    @staticmethod
    def _places(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        byte_idx, bit_idx = np.divmod(shingles >> 64 - _SIEVE_BITS, 8)
        return byte_idx, (1 << bit_idx).astype(np.uint8)


class ItemIndex:
    """A multi-index hash table of SimHash fingerprints for items with ``width`` words per shingle."""

    def __init__(
        self, items: Sequence[Row], width: int, settings: LeakSettings
    ) -> None:
        self.width, self.settings = width, settings
        self.item_ids = [item.item_id for item in items]
        self.shingled = [hash_shingles(words_of(item.text), width) for item in items]
        sizes = np.array([len(shingles) for shingles, _ in self.shingled])
        self.sizes = np.unique(sizes)
        min_overlap = np.ceil(
            settings.min_similarity
            * np.array([weights.sum() for _, weights in self.shingled])
            - 1e-9
        )
        self.least_needed = np.array(
            [min_overlap[sizes == size].min() for size in self.sizes]
        )
        self.known = np.zeros(1 << _FILTER_BITS, bool)
        self.known[
            np.concatenate([shingles for shingles, _ in self.shingled])
            >> 64 - _FILTER_BITS
        ] = True

        fingerprints = (
            window_fingerprints(*item, np.array([0]), np.array([len(item[0])]))
            for item in self.shingled
        )
        self.fingerprints = np.concatenate(list(fingerprints))
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(1 << _BLOCK_BITS)) <= settings.radius // _BLOCKS
        )
        keys = (
            self._block_keys(self.fingerprints, sizes)[:, :, None] ^ flip_masks
        ).ravel()
        order = np.argsort(keys)
        self.keys = keys[order]
        self.holders = (order // (_BLOCKS * len(flip_masks))).astype(np.int32)

    def best_windows(
        self, words: Sequence[bytes]
    ) -> dict[int, tuple[float, int, int, int]]:
        """Map each matched item's index to the similarity, first and last word index, and distance of its best window."""
        shingles, weights = hash_shingles(words, self.width)
        best_matches: dict[int, tuple[float, int, int, int]] = {}
        for starts, ends, sizes in self._promising_windows(shingles, weights):
            fingerprints = window_fingerprints(shingles, weights, starts, ends)
            for window_idx, item_idx, distance in zip(
                *(arr.tolist() for arr in self.within_radius(fingerprints, sizes))
            ):
                best_similarity = (
                    best_matches[item_idx][0] if item_idx in best_matches else 0
                )
                if best_similarity < 1:
                    start = int(starts[window_idx])
                    end = int(ends[window_idx])
                    similarity = weighted_jaccard(
                        (shingles[start:end], weights[start:end]),
                        self.shingled[item_idx],
                    )
                    if (
                        similarity >= self.settings.min_similarity
                        and similarity > best_similarity
                    ):
                        best_matches[item_idx] = (
                            similarity,
                            start,
                            end + self.width - 2,
                            distance,
                        )
        return best_matches

    def within_radius(
        self, fingerprints: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return window indices, item indices and distances of same-size pairs within the radius, in index order."""
        keys = self._block_keys(fingerprints, sizes).ravel()
        starts = np.searchsorted(self.keys, keys)
        probe_idx, entry_idx = ranges(
            starts, np.searchsorted(self.keys, keys, "right") - starts
        )
        candidates = np.unique(
            probe_idx // _BLOCKS * len(self.item_ids) + self.holders[entry_idx]
        )
        window_idx, item_idx = np.divmod(candidates, len(self.item_ids))
        distances = np.bitwise_count(
            fingerprints[window_idx] ^ self.fingerprints[item_idx]
        )
        in_radius = distances <= self.settings.radius
        return window_idx[in_radius], item_idx[in_radius], distances[in_radius]

    def _promising_windows(
        self, shingles: np.ndarray, weights: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of starts, ends and item sizes for windows with enough filter hit weight to be a match."""
        hit_cumsum = np.append(
            0, np.cumsum(weights * self.known[shingles >> 64 - _FILTER_BITS])
        )
        if hit_cumsum[-1] < self.least_needed.min():
            return
        cumsum = np.append(0, np.cumsum(weights))
        num_shingles = len(shingles)
        step = max(_WINDOW_BATCH_SIZE // len(self.sizes), 1)
        for batch_start in range(0, num_shingles, step):
            starts = np.arange(batch_start, min(batch_start + step, num_shingles))[
                :, None
            ]
            ends = np.minimum(starts + self.sizes, num_shingles)
            min_overlap = np.maximum(
                self.least_needed,
                self.settings.min_similarity * (cumsum[ends] - cumsum[starts]) - 1e-9,
            )
            is_valid = (starts + self.sizes <= num_shingles) | (starts == 0)
            rows, columns = np.nonzero(
                is_valid & (hit_cumsum[ends] - hit_cumsum[starts] >= min_overlap)
            )
            for i in range(0, len(rows), _FINGERPRINT_BATCH_SIZE):
                row_idx = rows[i : i + _FINGERPRINT_BATCH_SIZE]
                col_idx = columns[i : i + _FINGERPRINT_BATCH_SIZE]
                yield row_idx + batch_start, ends[row_idx, col_idx], self.sizes[col_idx]

    @staticmethod
    def _block_keys(fingerprints: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        blocks = np.arange(_BLOCKS)
        values = (
            fingerprints[:, None] >> (blocks * _BLOCK_BITS).astype(np.uint64)
            & (1 << _BLOCK_BITS) - 1
        )
        return (sizes[:, None] * _BLOCKS + blocks) << _BLOCK_BITS | values.astype(
            np.int64
        )


def weighted_jaccard(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> float:
    """Compute the weighted Jaccard similarity of two shingle multisets."""
    left_counts, right_counts = (
        Counter(zip(shingles.tolist(), weights.tolist()))
        for shingles, weights in (left, right)
    )
    intersection = sum(
        weight * count for (_, weight), count in (left_counts & right_counts).items()
    )
    return intersection / int(left[1].sum() + right[1].sum() - intersection)
