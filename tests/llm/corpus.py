"""Helpers for building small synthetic corpora."""

import random
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq

from barloom.llm.tables import SCHEMAS
from barloom.sources.tables import table_path
from tests.market import arrow, make_df

WORDS = [
    "".join(parts)
    for size in (1, 2, 3)
    for parts in product("ba ne ki lo mu ré ta ß vo za".split(), repeat=size)
]
TEXT_SCHEMA = "doc_id bigint, text string"


def generate_text(seed, num_words=60):
    """Generate seeded random sentences, skewed towards short words."""
    rng = random.Random(seed)
    words = [WORDS[int(len(WORDS) * rng.random() ** 2)] for _ in range(num_words)]
    return " ".join(word + rng.choice([".", ","] + [""] * 8) for word in words)


def replace_word(text, index, replacement="changed"):
    """Return ``text`` with the word at ``index`` replaced."""
    words = text.split(" ")
    words[index] = replacement
    return " ".join(words)


def documents(spark, texts, **extra_cols):
    """Build a DataFrame from texts (numbered from 0) or ``(doc_id, text)`` pairs, with optional literal columns."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(texts)
    ]
    return make_df(spark, rows, TEXT_SCHEMA).selectExpr(
        "*", *(f"{value!r} AS `{name}`" for name, value in extra_cols.items())
    )


def collect_sorted_rows(df):
    """Collect a DataFrame's rows as tuples, sorted by value for a deterministic order."""
    return in_order(map(tuple, df.collect()))


def in_order(rows):
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def write_corpus(data_dir, **tables):
    """Write all input tables and return their directory. Tables that are not provided are written empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow(tables.get(name, []), schema), table_path(str(data_dir), name)
        )
    return str(data_dir)
