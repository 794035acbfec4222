"""Gap-weighted subsequence kernel for word similarity that tolerates character insertions and deletions."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd

from barloom.llm.arrays import combine, ranges, find_run_starts

_WORD_BATCH_SIZE = 512
_HASH_BITS, _GAP_BITS = 44, 4


@dataclass(frozen=True)
class SubsequenceKernel:
    """Word similarity based on shared subsequences. The start and end of a word count as characters.

    Attributes:
        lengths: subsequence lengths, in characters.
        max_gaps: maximum total number of characters a subsequence may skip.
        decay: factor applied to a subsequence's weight for each skipped character.
        power: exponent applied to the cosine similarity of two words' subsequence weights.
    """

    lengths: tuple[int, ...] = (4,)
    max_gaps: int = 2
    decay: float = 0.6
    power: int = 2

    def __post_init__(self) -> None:
        if not 0 <= self.max_gaps < 1 << _GAP_BITS or min(self.lengths) < 2:
            raise ValueError(
                "subsequences need two letters or more, and may skip from 0 to 15"
            )

    def matrix(self, words: Sequence[str], landmarks: Sequence[str]) -> np.ndarray:
        """Compute the kernel matrix between words and landmarks. An empty word has zero similarity to every word."""
        return np.concatenate(
            [np.empty((0, len(landmarks)), np.float32), *self._blocks(words, landmarks)]
        )

    def weighted_sums(
        self, words: Sequence[str], landmarks: Sequence[str], weights: np.ndarray
    ) -> np.ndarray:
        """Compute ``matrix(words, landmarks) @ weights`` without materializing the full matrix."""
        return np.concatenate(
            [
                np.empty(0),
                *(block @ weights for block in self._blocks(words, landmarks)),
            ]
        )

    def _blocks(
        self, words: Sequence[str], landmarks: Sequence[str]
    ) -> Iterator[np.ndarray]:
        landmark_ids, landmark_hashes, landmark_weights = self._subsequences(landmarks)
        order = np.argsort(landmark_hashes, kind="stable")
        landmark_ids = landmark_ids[order]
        landmark_hashes = landmark_hashes[order]
        landmark_weights = landmark_weights[order]
        run_starts = find_run_starts(landmark_hashes)
        hash_index = pd.Index(landmark_hashes[run_starts])
        run_lengths = np.diff(run_starts, append=len(landmark_hashes))
        for start in range(0, len(words), _WORD_BATCH_SIZE):
            batch = words[start : start + _WORD_BATCH_SIZE]
            word_ids, word_hashes, word_weights = self._subsequences(batch)
            run_idx = hash_index.get_indexer(word_hashes)
            matched = np.flatnonzero(run_idx >= 0)
            left_idx, right_idx = ranges(
                run_starts[run_idx[matched]], run_lengths[run_idx[matched]]
            )
            flat_idx = (word_ids[matched] * len(landmarks))[left_idx] + landmark_ids[
                right_idx
            ]
            cosines = np.bincount(
                flat_idx,
                word_weights[matched][left_idx] * landmark_weights[right_idx],
                len(batch) * len(landmarks),
            )
            yield cosines.astype(np.float32).reshape(
                len(batch), len(landmarks)
            ) ** self.power

    def _subsequences(
        self, words: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return L2-normalized sparse vectors as parallel arrays of word index, subsequence hash and weight."""
        code_points = np.frombuffer(
            "".join(f"\t{word}\n" for word in words).encode("utf-32-le"), "<u4"
        ).astype(np.uint64)
        word_ids = np.repeat(
            np.arange(len(words), dtype=np.uint64), [len(word) + 2 for word in words]
        )
        occurrences = []
        for length in self.lengths:
            for offsets in combinations(range(1, length + self.max_gaps), length - 1):
                starts = np.flatnonzero(
                    word_ids[: -offsets[-1]] == word_ids[offsets[-1] :]
                )
                running_hash = code_points[starts]
                for offset in offsets:
                    running_hash = combine(running_hash, code_points[starts + offset])
                entry = word_ids[starts] << _HASH_BITS | running_hash >> 64 - _HASH_BITS
                occurrences.append(entry << _GAP_BITS | offsets[-1] + 1 - length)
        occurrences = np.sort(np.concatenate(occurrences))
        run_starts = find_run_starts(occurrences >> _GAP_BITS)
        weights = np.add.reduceat(
            (self.decay ** np.arange(1 << _GAP_BITS))[
                occurrences & (1 << _GAP_BITS) - 1
            ],
            run_starts,
        )
        entries = (occurrences[run_starts] >> _GAP_BITS).view(np.int64)
        word_ids = entries >> _HASH_BITS
        hashes = entries & (1 << _HASH_BITS) - 1
        return (
            word_ids,
            hashes,
            weights / np.sqrt(np.bincount(word_ids, weights**2))[word_ids],
        )
