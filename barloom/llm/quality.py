"""Grade text quality using ordinal regression with a cumulative logit link.

Each text has a single score, the weighted sum of its hashed features. The probability of reaching a grade is the
sigmoid of that score minus the grade's threshold. All grades share the weights, and their thresholds are ordered.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from barloom.llm.arrays import combine, hash_values, find_run_starts
from barloom.llm.fitting import (
    Sample,
    SampleLimits,
    sample_labelled_texts,
    minimize,
    sigmoid,
)
from barloom.llm.texts import MEGABYTE, TokenizedTexts, map_text_batches, slice_by_bytes

# A word shape keeps punctuation and collapses each run of lowercase, uppercase or digit characters to one symbol.
_WORD_SHAPE_PATTERNS = (
    (r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+", "a"),
    (r"[\p{Lu}\p{Lt}]+", "A"),
    (r"\p{N}+", "0"),
)


@dataclass(frozen=True)
class QualityModel:
    """A fitted ordinal model, with ``grades`` in ascending order and a threshold for each grade except the lowest."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def chances(self, texts: pa.Array) -> np.ndarray:
        """Return, for each text and grade, the probability that the text has that grade or higher."""
        text_indices, bucket_indices, values = extract_hashed_features(
            texts, len(self.weights)
        )
        scores = np.bincount(
            text_indices, values * self.weights[bucket_indices], len(texts)
        )
        return sigmoid(scores[:, None] - np.append(-np.inf, self.thresholds))


def fit_quality(
    documents: DataFrame,
    ratings: DataFrame,
    rating_col: str = "quality",
    limits: SampleLimits = SampleLimits(),
) -> QualityModel:
    """Fit a model to the integer column ``rating_col`` of ``ratings``, sampling rated documents up to ``limits``.

    Null ratings are ignored. With a single grade every text gets that grade, and with none every text passes ungraded.
    """
    return train(sample_labelled_texts(documents, ratings, rating_col, limits))


def grade_texts(
    documents: DataFrame,
    model: QualityModel,
    min_grade: int = 1,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` (of ``min_grade`` or higher) and ``keep``, without a shuffle.

    ``keep`` is true when the tail probability is at least ``min_probability``. Null texts are treated as empty, and
    long texts are not truncated. Duplicate rows each get a result. Existing columns are preserved unless they share a
    name with an output column, and empty input produces empty output.
    """

    def grade_batch(texts: pa.Array) -> pa.Array:
        expected_grades = pa.nulls(len(texts), pa.float64())
        tail_probs = np.ones(len(texts))
        if len(model.grades):
            grade_probs = -np.diff(model.chances(texts), append=0)
            expected_grades = grade_probs @ model.grades
            tail_probs = grade_probs @ (model.grades >= min_grade)
        return pa.StructArray.from_arrays(
            [expected_grades, tail_probs.clip(0, 1)], ["expected", "tail"]
        )

    result = map_text_batches(grade_batch, "expected double, tail double")
    return documents.withColumns(
        {
            "expected_grade": result.expected,
            "tail_probability": result.tail,
            "keep": result.tail >= min_probability,
        }
    )


def extract_hashed_features(
    texts: pa.Array, buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a sparse feature matrix in COO format: text indices, bucket indices and values.

    The features are lowercased words, word shapes, and shape bigrams flagged for whether the same word repeats. Each
    value is the square root of the feature's frequency per word, which makes the score independent of text length.
    """
    words = TokenizedTexts.of(texts)
    shapes = words.distinct
    for pattern, symbol in _WORD_SHAPE_PATTERNS:
        shapes = pc.replace_substring_regex(shapes, pattern, symbol)
    word_hashes, shapes = (
        _hash_strings(column)[words.slots]
        for column in (pc.utf8_lower(words.distinct), shapes)
    )
    shape_bigrams = combine(
        np.roll(shapes, 1), shapes + (np.roll(words.slots, 1) == words.slots)
    )

    row_offsets = words.owners.astype(np.uint64) * np.uint64(buckets)
    flat_indices = np.concatenate(
        [
            row_offsets + hashes % np.uint64(buckets)
            for hashes in (word_hashes, ~shapes, shape_bigrams)
        ]
    )
    flat_indices.sort()
    starts = find_run_starts(flat_indices)
    text_indices, bucket_indices = np.divmod(
        flat_indices[starts].view(np.int64), buckets
    )
    return (
        text_indices,
        bucket_indices,
        np.sqrt(
            np.diff(starts, append=len(flat_indices))
            / np.bincount(words.owners)[text_indices]
        ),
    )


def _iter_feature_batches(
    texts: pa.Array, buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for chunk in slice_by_bytes(texts, MEGABYTE):
        text_indices, bucket_indices, values = extract_hashed_features(
            texts[chunk], buckets
        )
        yield text_indices + chunk.start, bucket_indices, values


def _hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.dictionary_encode()
    return hash_values(
        encoded.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    )[encoded.indices.to_numpy()]


def train(
    sample: Sample, buckets: int = 1 << 18, l2_penalty: float = 0.1
) -> QualityModel:
    """Fit a model by maximizing the weighted log-likelihood minus ``l2_penalty / 2`` times the squared weight norm."""
    grades, grade_indices = np.unique(sample.labels, return_inverse=True)
    num_thresholds = len(grades) - 1
    weights = np.zeros(buckets)
    if num_thresholds < 1:
        return QualityModel(grades, np.empty(0), weights)
    text_indices, bucket_indices, values = map(
        np.concatenate, zip(*_iter_feature_batches(sample.texts, buckets))
    )
    active_buckets = np.flatnonzero(np.bincount(bucket_indices))
    columns = np.searchsorted(active_buckets, bucket_indices)

    def get_threshold_deltas(params: np.ndarray) -> np.ndarray:
        """Return the first threshold and subsequent increments, which are fitted in log space to enforce ordering."""
        return np.append(params[0], np.exp(params[1:num_thresholds]))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        coefficients = params[num_thresholds:]
        thresholds = np.concatenate(
            [[-np.inf], np.cumsum(get_threshold_deltas(params)), [np.inf]]
        )
        scores = np.bincount(
            text_indices, values * coefficients[columns], len(grade_indices)
        )
        prob_at_least = sigmoid(scores - thresholds[grade_indices])
        prob_above = sigmoid(scores - thresholds[grade_indices + 1])
        likelihood = np.maximum(prob_at_least - prob_above, 1e-300)
        lower_grad, upper_grad = (
            sample.weights * prob * (1 - prob) / likelihood
            for prob in (prob_at_least, prob_above)
        )
        threshold_grad = (
            np.bincount(grade_indices, lower_grad)[1:]
            - np.bincount(grade_indices, upper_grad)[:-1]
        )
        delta_grad = np.cumsum(threshold_grad[::-1])[::-1] * np.append(
            1, get_threshold_deltas(params)[1:]
        )
        weight_grad = (
            np.bincount(columns, values * (upper_grad - lower_grad)[text_indices])
            + l2_penalty * coefficients
        )
        return l2_penalty / 2 * coefficients @ coefficients - sample.weights @ np.log(
            likelihood
        ), np.append(delta_grad, weight_grad)

    best_params = minimize(objective, np.zeros(num_thresholds + len(active_buckets)))
    weights[active_buckets] = best_params[num_thresholds:]
    return QualityModel(grades, np.cumsum(get_threshold_deltas(best_params)), weights)
