"""Tests for benchmark leak detection, checked against a brute-force comparison of every window with every item."""

import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row

from barloom.llm import queries
from barloom.llm.decontamination import (
    ItemIndex,
    LeakSettings,
    ShingleBitmapFilter,
    find_leaks,
)
from barloom.llm.tables import SCHEMAS
from tests.llm.corpus import (
    documents,
    replace_word,
    generate_text,
    collect_sorted_rows,
    write_corpus,
)
from tests.market import make_df

BENCHMARK_ITEMS = [
    generate_text(1000 + size, size) for size in (8, 14, 30, 60, 61, 120)
]


def reference_similarity(text, item):
    def compute_weights(words):
        shingles = Counter(zip(*(words[offset:] for offset in range(5))))
        return Counter(
            {
                shingle: count * len("".join(shingle).encode())
                for shingle, count in shingles.items()
            }
        )

    words, item_words = (re.findall(r"\w+", value.casefold()) for value in (text, item))
    target = compute_weights(item_words)
    windows = (
        compute_weights(words[i : i + len(item_words)])
        for i in range(max(len(words) - len(item_words), 0) + 1)
    )
    return max(
        (window & target).total() / (window | target).total() for window in windows
    )


def test_max_radius_finds_all_similar_windows_regardless_of_pass_count(spark):
    passages = [
        *BENCHMARK_ITEMS,
        *(replace_word(item, index) for item in BENCHMARK_ITEMS for index in (0, 7)),
        BENCHMARK_ITEMS[3][: len(BENCHMARK_ITEMS[3]) // 2],
        "",
    ]
    texts = [
        f"{generate_text(seed, 20)} {passage} {generate_text(-seed, 9)}"
        for seed, passage in enumerate(passages, 1)
    ]
    texts += [
        BENCHMARK_ITEMS[5].rsplit(" ", 6)[0],
        f"{BENCHMARK_ITEMS[0]} {BENCHMARK_ITEMS[1]}",
    ]
    pairs = product(enumerate(texts), enumerate(BENCHMARK_ITEMS))
    scores = [
        (doc_id, item_id, reference_similarity(text, item))
        for (doc_id, text), (item_id, item) in pairs
    ]
    expected = [row for row in scores if row[2] >= 0.8]
    inputs = documents(spark, texts), make_df(
        spark, list(enumerate(BENCHMARK_ITEMS)), SCHEMAS["benchmark"]
    )
    leaks = find_leaks(*inputs, LeakSettings(radius=64, items_per_pass=4))
    assert (
        collect_sorted_rows(leaks.select("doc_id", "item_id", "similarity")) == expected
        and len(expected) > 14
    )
    assert collect_sorted_rows(find_leaks(*inputs)) == collect_sorted_rows(
        leaks.filter("distance <= 14")
    )


def test_index_returns_exactly_the_items_within_hamming_radius():
    index = ItemIndex(
        [Row(item_id=seed, text=generate_text(seed, 20)) for seed in range(30)],
        5,
        LeakSettings(),
    )
    rng = np.random.default_rng(1)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.choice(64, count, replace=False))
        for count in rng.integers(10, 18, 3000)
    ]
    fingerprints = index.fingerprints[rng.integers(30, size=3000)] ^ np.array(
        flip_masks, np.uint64
    )
    window, item, _ = index.within_radius(fingerprints, np.full(3000, 16))
    assert np.array_equal(
        [window, item],
        np.nonzero(np.bitwise_count(fingerprints[:, None] ^ index.fingerprints) <= 14),
    )


@settings(max_examples=200, deadline=None)
@given(
    st.text("ab", min_size=5, max_size=20),
    st.text("abc", max_size=40),
    st.integers(0, 40),
    st.integers(0, 3),
)
def test_bitmap_filter_accepts_text_at_similarity_threshold(
    item, context, offset, trim
):
    item, text = (
        " ".join(chars).replace("b", "bbb")
        for chars in (item, context[:offset] + item[trim:] + context[offset:])
    )
    if similarity := reference_similarity(text, item):
        assert ShingleBitmapFilter(
            [item], LeakSettings(min_similarity=similarity)
        ).may_leak(text)


def test_bitmap_filter_rejects_clean_texts_and_scattered_phrases():
    bitmap_filter = ShingleBitmapFilter(BENCHMARK_ITEMS[2:], LeakSettings())
    words = BENCHMARK_ITEMS[5].split()
    scattered = " ".join(
        f"{' '.join(words[i : i + 8])} {generate_text(i, 10)}" for i in range(0, 120, 8)
    )
    assert not any(
        map(
            bitmap_filter.may_leak,
            ["", scattered, *(generate_text(seed, 500) for seed in range(100))],
        )
    )


def test_report_locates_uppercased_item_at_end_of_long_text(spark, tmp_path):
    prefix = f"😀 {generate_text(1, 40_000)} "
    passage = BENCHMARK_ITEMS[2].upper().replace(" ", " | ")
    data_dir = write_corpus(
        tmp_path,
        documents=[(1, prefix + passage), (2, prefix)],
        benchmark=list(enumerate(BENCHMARK_ITEMS)),
    )
    end = len(prefix + passage.rstrip(".,"))
    assert collect_sorted_rows(queries.benchmark_leaks(spark, data_dir)) == [
        (1, 2, len(prefix), end, 0, 1.0)
    ]


@pytest.mark.parametrize(
    "passes",
    [LeakSettings(), LeakSettings(items_per_pass=2)],
    ids=["one pass", "several"],
)
def test_handles_edge_case_rows_short_items_and_empty_tables(spark, passes):
    items = make_df(
        spark,
        [(1, "two words"), (1, "two words"), (None, "Solo"), (2, None), (3, "?!")],
        SCHEMAS["benchmark"],
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "two"),
        (4, "Two words, two words"),
        (4, "Two words, two words"),
        (None, "a solo"),
    ]
    docs = documents(spark, rows, item_id=9, start=9)
    assert collect_sorted_rows(find_leaks(docs, items, passes)) == [
        (4, 1, 0, 9, 0, 1.0)
    ] * 2 + [(None, None, 2, 6, 0, 1.0)]
    assert (
        find_leaks(docs, items.limit(0)).count()
        == find_leaks(documents(spark, []), items, passes).count()
        == 0
    )
