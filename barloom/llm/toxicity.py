"""Toxicity scoring with a support vector machine (SVM) on a subsequence string kernel.

The SVM classifies sentences. The kernel between two sentences is the sum of the subsequence kernel over their words,
and Nystrom landmarks reduce it to a fixed number of features. A text takes the maximum of its sentence scores, so an
insult is not diluted by a long clean text around it.

Labels may apply to sentences or to longer texts. Every sentence of a clean text is treated as clean. In a toxic text,
the positive examples are the sentences with a word strongly associated with the label, and always the most suspect one.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from barloom.llm.arrays import ranges, find_run_starts
from barloom.llm.fitting import (
    Sample,
    SampleLimits,
    sample_labelled_texts,
    minimize,
    sigmoid,
)
from barloom.llm.string_kernel import SubsequenceKernel
from barloom.llm.texts import MEGABYTE, TokenizedTexts, map_text_batches

_SENTENCE_WORDS = 8
_MAX_WORD_LENGTH = 40
_MIN_SPELLED_WORD_LENGTH = 3
_SENTENCES_PER_LABEL = 3000
# Frequency of an insult in clean texts, relative to a neutral word.
_CLEAN_TEXT_INSULT_RATE = 0.02


@dataclass(frozen=True)
class Sentences:
    """Tokenized sentences of a batch of texts.

    Words are lowercased and stripped of punctuation, and runs of single letters are merged into one word. A sentence
    ends at a full stop, question mark, exclamation mark or line break. Long sentences and words are split into chunks.

    Attributes:
        words: the vocabulary.
        slots: index into ``words`` for each token of each text. Consecutive duplicates map to the empty word.
        starts: start offset of each sentence in ``slots``.
        owners: index of the text that each sentence belongs to. Every text has at least one sentence.
    """

    words: list[str]
    slots: np.ndarray
    starts: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Sentences:
        """Split ``texts``, which must not contain nulls, into sentences."""
        texts = pc.replace_substring_regex(
            pc.replace_substring(texts, "\n", ". "),
            rf"\S{{{_MAX_WORD_LENGTH}}}",
            r"\0 ",
        )
        tokens = TokenizedTexts.of(texts)
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(tokens.distinct), r"[^\pL\pN]+", ""
        ).dictionary_encode()
        words = normalized.dictionary.to_numpy(zero_copy_only=False).tolist()
        word_ids = normalized.indices.to_numpy()[tokens.slots]
        empty_id = words.index("")

        is_single_char = (pc.utf8_length(normalized.dictionary).to_numpy() == 1)[
            word_ids
        ]
        runs = np.flatnonzero(np.diff(is_single_char, prepend=False)).reshape(-1, 2)
        for start, end in runs[runs[:, 1] - runs[:, 0] >= _MIN_SPELLED_WORD_LENGTH]:
            words.append("".join(words[word_id] for word_id in word_ids[start:end]))
            word_ids[start], word_ids[start + 1 : end] = len(words) - 1, empty_id
        word_ids[1:][word_ids[1:] == word_ids[:-1]] = empty_id

        is_sentence_end = pc.match_substring_regex(
            tokens.distinct, r"^$|[.!?]$"
        ).to_numpy(zero_copy_only=False)[tokens.slots]
        sentence_starts = np.flatnonzero(np.roll(is_sentence_end, 1))
        sentence_idx, chunk_idx = ranges(
            np.zeros_like(sentence_starts),
            -(-np.diff(sentence_starts, append=len(word_ids)) // _SENTENCE_WORDS),
        )
        chunk_starts = sentence_starts[sentence_idx] + chunk_idx * _SENTENCE_WORDS
        return cls(words, word_ids, chunk_starts, tokens.owners[chunk_starts])

    def worst(
        self, word_scores: np.ndarray, pooling: np.ufunc = np.add
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's maximum sentence score and the index of the first sentence with that score."""
        scores = pooling.reduceat(word_scores[self.slots], self.starts)
        max_scores = np.maximum.reduceat(scores, find_run_starts(self.owners))
        max_idx = np.flatnonzero(scores == max_scores[self.owners])
        return max_scores, max_idx[find_run_starts(self.owners[max_idx])]

    def slots_of(self, sentence_idx: np.ndarray) -> np.ndarray:
        """Return one row of word ids per selected sentence, padded with the empty word."""
        padded = np.full((len(sentence_idx), _SENTENCE_WORDS), self.words.index(""))
        row, column = ranges(
            np.zeros_like(sentence_idx),
            np.diff(self.starts, append=len(self.slots))[sentence_idx],
        )
        padded[row, column] = self.slots[self.starts[sentence_idx][row] + column]
        return padded


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted SVM. ``slope`` and ``intercept`` calibrate a text's maximum sentence margin to a probability."""

    kernel: SubsequenceKernel
    landmarks: list[str]
    coefficients: np.ndarray
    bias: float
    slope: float
    intercept: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability that each text is toxic."""
        sentences = Sentences.of(texts)
        max_scores, _ = sentences.worst(
            self.kernel.weighted_sums(
                sentences.words, self.landmarks, self.coefficients
            )
        )
        return sigmoid(self.slope * np.tanh(max_scores + self.bias) + self.intercept)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    limits: SampleLimits = SampleLimits(),
) -> ToxicityModel:
    """Fit a model on a sample bounded by ``limits``. In ``labels``, a ``label_col`` value above 0 means toxic.

    Null labels are ignored. If either class is missing, every text gets the same score: the fraction of toxic examples,
    smoothed with pseudocounts of one toxic and nine clean.
    """
    return train(sample_labelled_texts(documents, labels, label_col, limits))


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least ``threshold``) without a shuffle.

    Null texts are scored as empty, and every sentence is scored regardless of text length. Duplicate rows each get a
    result. Existing columns with either name are overwritten and the rest are kept. Empty input produces empty output.
    """
    score = map_text_batches(
        lambda texts: pa.array(model.probabilities(texts)), "double", 16 * MEGABYTE
    )
    return documents.withColumns(
        {"score": score, "predicted": (score >= threshold).cast("int")}
    )


def train(
    sample: Sample,
    kernel: SubsequenceKernel = SubsequenceKernel(),
    num_landmarks: int = 512,
    cost: float = 1.0,
    num_rounds: int = 2,
    seed: int = 7,
) -> ToxicityModel:
    """Fit the SVM ``num_rounds`` times, adding the previous fit's top-scoring clean sentences as hard negatives.

    Each training sentence is augmented with a copy that has a letter inserted into every word, which widens the margin
    against obfuscated insults.
    """
    is_toxic = sample.labels > 0
    rng = np.random.default_rng(seed)
    if is_toxic.all() or not is_toxic.any():
        return ToxicityModel(
            kernel,
            [],
            np.empty(0),
            0.0,
            0.0,
            np.log((is_toxic.sum() + 1) / ((~is_toxic).sum() + 9)),
        )
    sentences = Sentences.of(sample.texts)
    landmarks, word_scores = _select_landmarks(
        sentences.words,
        *_compute_log_likelihood_ratios(sentences, is_toxic),
        kernel,
        num_landmarks,
    )
    eigvals, eigvecs = np.linalg.eigh(
        kernel.matrix(landmarks, landmarks).astype(np.float64)
    )
    whitening = (eigvecs[:, eigvals > 1e-4] / np.sqrt(eigvals[eigvals > 1e-4])).astype(
        np.float32
    )

    def build_features(sentence_idx: np.ndarray) -> np.ndarray:
        """Compute Nystrom features for the original and obfuscated versions of each sentence."""
        columns = [
            [sentences.words[word_id] for word_id in column]
            for column in sentences.slots_of(sentence_idx).T
        ]
        variants = columns, [_insert_random_letters(words, rng) for words in columns]
        kernel_sums = [
            sum(kernel.matrix(words, landmarks) for words in variant)
            for variant in variants
        ]
        return np.stack(kernel_sums, axis=1).reshape(-1, len(landmarks)) @ whitening

    _, top_idx = sentences.worst(word_scores, np.maximum)
    # A score is significant if hardly any word in a vocabulary of this size would reach it by chance.
    significant = np.maximum.reduceat(
        word_scores[sentences.slots], sentences.starts
    ) > np.log(len(word_scores))
    significant = rng.permutation(
        np.flatnonzero(significant & is_toxic[sentences.owners])
    )[:_SENTENCES_PER_LABEL]
    clean_idx = rng.permutation(np.flatnonzero(~is_toxic[sentences.owners]))[
        :_SENTENCES_PER_LABEL
    ]
    train_idx = np.unique(np.concatenate([significant, clean_idx, top_idx[is_toxic]]))
    features = build_features(train_idx)
    for _ in range(num_rounds):
        hard_negatives = np.setdiff1d(top_idx[~is_toxic], train_idx)
        train_idx = np.append(train_idx, hard_negatives)
        features = np.concatenate([features, build_features(hard_negatives)])
        weights, bias = _fit_svm(
            features, np.repeat(is_toxic[sentences.owners[train_idx]], 2), cost
        )
        coefficients = whitening @ weights
        max_scores, top_idx = sentences.worst(
            kernel.weighted_sums(sentences.words, landmarks, coefficients)
        )
    slope, intercept = _fit_platt_scaling(
        np.tanh(max_scores + bias), is_toxic, sample.weights
    )
    return ToxicityModel(kernel, landmarks, coefficients, bias, slope, intercept)


def _compute_log_likelihood_ratios(
    sentences: Sentences, is_toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's log-likelihood ratio (insult vs. neutral) and its document frequency in clean texts.

    A word's toxic document frequency is capped at its number of distinct neighbours in toxic texts. Otherwise,
    near-duplicates of one toxic text would inflate the ratios of all its words.
    """
    word_ids = sentences.slots
    vocab_size = len(sentences.words)
    text_ids = np.repeat(
        sentences.owners, np.diff(sentences.starts, append=len(word_ids))
    )

    def count_distinct(values: np.ndarray, mask: np.ndarray) -> np.ndarray:
        pairs = np.sort(values[mask].astype(np.int64) * vocab_size + word_ids[mask])
        return np.bincount(
            pairs[find_run_starts(pairs)] % vocab_size, minlength=vocab_size
        )

    toxic_counts = count_distinct(text_ids, is_toxic[text_ids])
    clean_counts = count_distinct(text_ids, ~is_toxic[text_ids])
    neutral_clean_rate = clean_counts.sum() / (clean_counts.sum() + toxic_counts.sum())
    insult_clean_rate = neutral_clean_rate * _CLEAN_TEXT_INSULT_RATE
    toxic_counts = np.minimum.reduce(
        [
            toxic_counts,
            *(
                count_distinct(np.roll(word_ids, shift), is_toxic[text_ids])
                for shift in (1, -1)
            ),
        ]
    )
    return (
        toxic_counts * np.log((1 - insult_clean_rate) / (1 - neutral_clean_rate))
        + clean_counts * np.log(insult_clean_rate / neutral_clean_rate),
        clean_counts,
    )


def _select_landmarks(
    words: list[str],
    log_ratios: np.ndarray,
    clean_counts: np.ndarray,
    kernel: SubsequenceKernel,
    num_landmarks: int,
) -> tuple[list[str], np.ndarray]:
    """Return the landmarks (the likeliest insults plus as many similar clean words) and each word's toxicity score.

    Evidence is pooled across similar suspect words, so rare variants of the same insult reinforce each other.
    """
    suspect_ids = np.argsort(-log_ratios, kind="stable")[: num_landmarks // 2]
    clean_ids = np.setdiff1d(np.flatnonzero(clean_counts), suspect_ids)
    suspect_words = [words[word_id] for word_id in suspect_ids]
    weights = log_ratios[suspect_ids].clip(0).astype(np.float32)
    similarity = kernel.weighted_sums(
        [words[word_id] for word_id in clean_ids], suspect_words, weights
    )
    similar_ids = clean_ids[
        np.argsort(-similarity * np.sqrt(clean_counts[clean_ids]), kind="stable")[
            : num_landmarks - len(suspect_ids)
        ]
    ]
    word_scores = log_ratios.copy()
    word_scores[suspect_ids] = np.where(
        weights > 0,
        kernel.weighted_sums(suspect_words, suspect_words, weights),
        log_ratios[suspect_ids],
    )
    return suspect_words + [words[word_id] for word_id in similar_ids], word_scores


def _insert_random_letters(words: list[str], rng: np.random.Generator) -> list[str]:
    """Insert a random letter at a random interior position of each word."""
    letters = rng.choice(list(string.ascii_lowercase), len(words)).tolist()
    positions = rng.integers(
        1, np.array([max(len(word), 2) for word in words], int)
    ).tolist()
    return [
        word[:pos] + letter * (pos < len(word)) + word[pos:]
        for word, pos, letter in zip(words, positions, letters)
    ]


def _fit_svm(
    features: np.ndarray, is_positive: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Return the weights and bias minimizing half the squared weight norm plus ``cost`` times squared hinge loss."""
    signs = np.where(is_positive, 1.0, -1.0)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, bias = params[:-1], params[-1]
        slack = np.maximum(
            1 - signs * (features @ weights.astype(np.float32) + bias), 0
        )
        score_gradient = -2 * cost * signs * slack
        gradient = np.append(
            weights + score_gradient.astype(np.float32) @ features, score_gradient.sum()
        )
        return weights @ weights / 2 + cost * slack @ slack, gradient

    solution = minimize(objective, np.zeros(features.shape[1] + 1))
    return solution[:-1], solution[-1]


def _fit_platt_scaling(
    margins: np.ndarray, is_toxic: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit a logistic curve to smoothed labels (Platt scaling) and return its slope and intercept."""
    targets = np.where(
        is_toxic,
        (is_toxic.sum() + 1) / (is_toxic.sum() + 2),
        1 / ((~is_toxic).sum() + 2),
    )
    design = np.column_stack([margins, np.ones(len(margins))])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        logits = design @ params
        return (
            weights @ (np.logaddexp(0, logits) - targets * logits),
            (weights * (sigmoid(logits) - targets)) @ design,
        )

    return minimize(objective, np.zeros(2))
