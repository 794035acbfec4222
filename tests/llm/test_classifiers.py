"""Accuracy tests for the toxicity and quality models on held-out texts."""

import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from barloom.llm import quality, queries, toxicity
from barloom.llm.fitting import Sample, SampleLimits, sample_labelled_texts
from barloom.llm.string_kernel import SubsequenceKernel
from tests.llm.corpus import (
    documents,
    replace_word,
    generate_text,
    collect_sorted_rows,
    write_corpus,
)
from tests.market import make_df

LABEL_SCHEMA = "doc_id bigint, quality int, toxic int"
# Mild insults injected into synthetic text to create toxic examples.
INSULTS = ["idiot", "stupid", "worthless", "pathetic"]
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n. "),
    (4, "x" * 50_000),
    (4, "x" * 50_000),
    (None, generate_text(1, 20_000)),
]


def make_toxic_text(seed, insult):
    return replace_word(generate_text(seed), seed % 60, insult)


def make_noisy_text(seed, noise_rate):
    """Generate synthetic text in which each word is corrupted with probability ``noise_rate``."""
    rng = random.Random(seed)
    return " ".join(
        f"{word.upper()}!!" if rng.random() < noise_rate else word
        for word in generate_text(seed, 150).split()
    )


def make_sample(texts, labels):
    return Sample(pa.array(texts), np.array(labels), np.ones(len(texts)))


@pytest.fixture(scope="module")
def machine():
    texts = [
        make_toxic_text(seed, INSULTS[seed % 4]) if seed < 80 else generate_text(seed)
        for seed in range(400)
    ]
    return toxicity.train(make_sample(texts, [seed < 80 for seed in range(400)]))


@pytest.fixture(scope="module")
def grader():
    grades = [(1, 2, 3, 5)[seed % 4] for seed in range(400)]
    return quality.train(
        make_sample(
            [make_noisy_text(seed, (3 - seed % 4) / 4) for seed in range(400)], grades
        )
    )


def test_kernel_matches_reference_implementation():
    def compute_features(word):
        padded, weights = f"^{word}$", Counter()
        for indices in (
            indices
            for size in (2, 3)
            for indices in combinations(range(len(padded)), size)
        ):
            if (gaps := indices[-1] - indices[0] + 1 - len(indices)) <= 2:
                weights["".join(padded[index] for index in indices)] += 0.5**gaps
        norm = np.linalg.norm(list(weights.values()))
        return Counter({key: value / norm for key, value in weights.items()})

    words = ["idiot", "idxiot", "banana", "a", "née"]
    vectors = list(map(compute_features, words))
    expected = [
        [sum(left[key] * right[key] for key in left) ** 2 for right in vectors]
        for left in vectors
    ]
    np.testing.assert_allclose(
        SubsequenceKernel((2, 3), 2, 0.5, 2).matrix(words, words), expected, atol=1e-6
    )


@pytest.mark.parametrize(
    "insult",
    [
        "idiot",
        "IDIOT!",
        "i.d.i.o.t",
        "s t u p i d",
        "stuupid",
        "worthxless",
        "pa-thetiqc",
    ],
)
def test_detects_plain_and_obfuscated_insults(machine, insult):
    assert (
        machine.probabilities(
            pa.array([make_toxic_text(seed, insult) for seed in range(1000, 1010)])
        ).min()
        > 0.3
    )


def test_accepts_clean_texts_and_flags_insult_at_end_of_long_text(machine):
    assert (
        machine.probabilities(
            pa.array([generate_text(seed) for seed in range(1000, 1200)])
        ).max()
        < 0.3
    )
    assert (
        machine.probabilities(pa.array([generate_text(5, 30_000) + " idiot"]))[0] > 0.9
    )


def test_toxicity_scoring_handles_edge_cases(spark, machine):
    scored = toxicity.score_toxicity(
        documents(spark, EDGE_CASE_ROWS, score="old", note="kept"), machine
    )
    assert collect_sorted_rows(scored.select("doc_id", "note", "predicted")) == [
        (doc_id, "kept", 0) for doc_id, _ in EDGE_CASE_ROWS
    ]
    assert toxicity.score_toxicity(documents(spark, []), machine).count() == 0


def test_grades_are_ordered_and_predicted_accurately(grader):
    assert (
        grader.grades.tolist() == [1, 2, 3, 5]
        and (np.diff(grader.thresholds) > 0).all()
    )
    probs = grader.chances(
        pa.array(
            [make_noisy_text(seed, (3 - seed % 4) / 4) for seed in range(1000, 1200)]
        )
    )
    assert ((probs > 0.5).sum(axis=1) - 1 == np.arange(200) % 4).mean() > 0.95


def test_expected_grade_and_tail_match_model_probabilities(spark, grader):
    texts = [make_noisy_text(seed, seed / 8) for seed in range(8)]
    graded = quality.grade_texts(
        documents(spark, texts, keep="old"), grader, min_grade=3
    )
    graded = graded.toPandas().sort_values("doc_id")
    probs = np.vstack([grader.chances(pa.array([text])) for text in texts])
    np.testing.assert_allclose(graded.expected_grade, probs @ [1, 1, 1, 2])
    np.testing.assert_allclose(graded.tail_probability, probs[:, 2], atol=1e-12)
    assert (
        graded.keep.tolist() == (probs[:, 2] >= 0.5).tolist()
        and graded.keep.iloc[0]
        and not graded.keep.iloc[-1]
    )


def test_quality_grading_handles_edge_cases(spark, grader):
    graded = collect_sorted_rows(
        quality.grade_texts(documents(spark, EDGE_CASE_ROWS), grader).select(
            "doc_id", "expected_grade"
        )
    )
    assert (
        len(graded) == len(EDGE_CASE_ROWS)
        and graded[0][1] == graded[1][1]
        and all(1 <= grade <= 5 for _, grade in graded)
    )
    assert quality.grade_texts(documents(spark, []), grader).count() == 0


@pytest.mark.parametrize(
    ("labels", "grade", "score"),
    [([], None, 1 / 10), ([(0, 1, 0), (1, None, None)], 1, 1 / 11)],
)
def test_predictions_are_constant_with_fewer_than_two_classes(
    spark, labels, grade, score
):
    docs = documents(spark, ["some text", None])
    labels = make_df(spark, labels, LABEL_SCHEMA)
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels))
    graded = quality.grade_texts(scored, quality.fit_quality(docs, labels))
    assert (
        collect_sorted_rows(graded.select("expected_grade", "keep", "score"))
        == [(grade, True, pytest.approx(score))] * 2
    )


def test_sample_respects_limits_and_weights_preserve_class_proportions(spark):
    docs = documents(
        spark,
        [f"text {doc_id:03}" for doc_id in range(100)]
        + ["long " * 100, (0, "text 000")],
    )
    labels = make_df(
        spark,
        [(doc_id, int(doc_id >= 90), None) for doc_id in [*range(101), 0]]
        + [(None, 1, 1)],
        LABEL_SCHEMA,
    )
    sample = sample_labelled_texts(
        docs, labels, "quality", SampleLimits(texts=20, text_bytes=100)
    )
    assert Counter(sample.labels.tolist()) == {0: 12, 1: 10}
    assert [
        int(text[5:]) >= 90 for text in sample.texts.to_pylist()
    ] == sample.labels.tolist()
    assert np.average(sample.labels, weights=sample.weights) == pytest.approx(11 / 101)


def test_reports_are_accurate_and_held_out_labels_have_no_effect(spark, tmp_path):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 4 == 2

    texts = [
        (
            make_toxic_text(n, INSULTS[n % 4]),
            make_noisy_text(n, 0.9),
            *[generate_text(n)] * 3,
        )[n % 5]
        for n in range(300)
    ]
    poisoned_labels = [
        (n, int(n % 5 != 1), int((n % 5 == 0) != is_held_out(n))) for n in range(200)
    ]
    data_dir = write_corpus(
        tmp_path, documents=list(enumerate(texts)), labels=poisoned_labels
    )
    scores = queries.toxicity_scores(spark, data_dir)
    assert scores.dtypes == [
        ("doc_id", "bigint"),
        ("held_out", "boolean"),
        ("score", "double"),
        ("predicted", "int"),
    ]
    assert collect_sorted_rows(scores.drop("score")) == [
        (n, is_held_out(n), n % 5 == 0) for n in range(300)
    ]
    grades = queries.quality_grades(spark, data_dir)
    assert collect_sorted_rows(grades.select("doc_id", "keep")) == [
        (n, n % 5 != 1) for n in range(300)
    ]
