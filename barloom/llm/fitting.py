"""Utilities for training small classifiers on a size-limited labelled sample."""

from __future__ import annotations

from collections import Counter, deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from barloom.llm.shuffles import staged
from barloom.llm.texts import MEGABYTE, sanitize_text
from barloom.sources.scratch import release

MAX_LABELS = 32


@dataclass(frozen=True)
class SampleLimits:
    """Maximum number of texts and total text bytes to sample per label."""

    texts: int = 5000
    text_bytes: int = 6 * MEGABYTE


@dataclass(frozen=True)
class Sample:
    """A labelled training sample. The ``weights`` have mean 1 and restore the label distribution of the full dataset."""

    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, label_col: str, limits: SampleLimits
) -> Sample:
    """Sample whole texts, stratified by the integer ``label_col``, in content hash order up to ``limits``.

    Rows with a null id or label are dropped, and texts that would exceed the limits are skipped. Duplicates count once.
    """
    texts_df = documents.select("doc_id", sanitize_text().alias("text")).withColumn(
        "digest", xxhash64("text")
    )
    valid_labels_df = (
        labels.select("doc_id", col(label_col).cast("int").alias("label"))
        .dropna()
        .distinct()
    )
    sizes_df = texts_df.select("doc_id", "digest", octet_length("text").alias("size"))
    candidates_df = staged(
        sizes_df.join(valid_labels_df, "doc_id").drop("doc_id").distinct(), "labelled"
    )
    label_counts = dict(
        candidates_df.groupBy("label").count().orderBy("label").take(MAX_LABELS + 1)
    )
    if len(label_counts) > MAX_LABELS:
        raise ValueError(f"{label_col} has more than {MAX_LABELS} values")

    selected = []
    for label in label_counts:
        remaining_bytes = limits.text_bytes
        for row in (
            candidates_df.filter(col("label") == label)
            .orderBy("digest")
            .take(limits.texts)
        ):
            if row.size <= remaining_bytes:
                remaining_bytes -= row.size
                selected.append((row.digest, label))
    release(candidates_df)
    if not selected:
        return Sample(pa.array([], pa.string()), np.empty(0, np.int64), np.empty(0))

    digests, sample_labels = map(np.array, zip(*selected))
    digests_df = documents.sparkSession.createDataFrame(pa.table({"digest": digests}))
    text_by_digest = dict(
        texts_df.join(broadcast(digests_df), "digest", "left_semi")
        .select("digest", "text")
        .distinct()
        .collect()
    )
    sample_counts = Counter(sample_labels.tolist())
    weights = np.array(
        [label_counts[label] / sample_counts[label] for label in sample_labels.tolist()]
    )
    sample_texts = pa.array(
        [text_by_digest[digest] for digest in digests.tolist()], pa.string()
    )
    return Sample(sample_texts, sample_labels, weights / weights.mean())


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    max_iter: int = 200,
    history_size: int = 10,
) -> np.ndarray:
    """Return the minimizer of a smooth convex function using L-BFGS. ``objective`` returns its value and gradient."""
    x, history = x0, deque(maxlen=history_size)
    loss, gradient = objective(x)
    for _ in range(max_iter):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
        else:
            direction = direction / max(np.linalg.norm(direction), 1)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction = direction + step * (
                alpha - grad_diff @ direction / (step @ grad_diff)
            )

        for step_size in 0.5 ** np.arange(30):
            new_loss, new_gradient = objective(x + step_size * direction)
            if new_loss <= loss + 1e-4 * step_size * (gradient @ direction):
                break
        if not loss - new_loss > 1e-7 * abs(loss):
            break
        if direction @ (new_gradient - gradient) > 0:
            history.append((step_size * direction, new_gradient - gradient))
        x = x + step_size * direction
        loss = new_loss
        gradient = new_gradient
    return x
