"""Tests for SimHash, embedding near-duplicates and connected components against brute-force references."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col, collect_list, sort_array

from barloom.llm import components, embeddings, queries, simhash
from barloom.llm.shuffles import TILE_KEY, split_into_tiles
from tests.llm.corpus import (
    documents,
    replace_word,
    in_order,
    generate_text,
    collect_sorted_rows,
    write_corpus,
)
from tests.market import make_df

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def reference_connected_components(nodes, edges):
    groups = {node: {node} for node in nodes}
    for src, dst in edges:
        if groups[src] is not groups[dst]:
            groups[src] |= groups[dst]
            groups.update(dict.fromkeys(groups[dst], groups[src]))
    return {node: min(group) for node, group in groups.items()}


def plain_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3])
        for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_hamming_pairs(fingerprints, distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= distance
    ]


def test_connected_components_handle_self_loops_duplicate_edges_and_nulls(spark):
    rng = random.Random(1)
    edges = [
        (rng.randrange(-200, 200), rng.randrange(-200, 200)) for _ in range(230)
    ] + [(5, 5)]
    expected = reference_connected_components(range(-200, 200), edges)
    result = components.connected_components(
        make_df(spark, [*edges, *edges, (None, 3)], "node bigint, other bigint")
    )
    assert dict(result.collect()) == {
        node: root for node, root in expected.items() if node != root
    }
    nodes = np.arange(-200, 200)
    assert components.find_component_roots(
        nodes, *(np.array(edges).T + 200)
    ).tolist() == list(expected.values())


def test_long_chain_converges_in_few_iterations(spark, monkeypatch):
    written, original_staged = [], components.staged
    monkeypatch.setattr(
        components,
        "staged",
        lambda df, name: written.append(name) or original_staged(df, name),
    )
    result = components.connected_components(
        spark.range(250).selectExpr("id AS node", "id + 1 AS other")
    )
    assert (
        dict(result.collect()) == dict.fromkeys(range(1, 251), 0)
        and written.count("parents") <= 10
    )


def test_skewed_bucket_is_split_into_small_tiles_covering_all_pairs(spark):
    df = spark.range(120).selectExpr("id", "if(id < 100, 0, id) AS bucket")
    tiled = split_into_tiles(df, ["bucket"], "id", 10)
    groups = (
        tiled.groupBy("bucket", *TILE_KEY).agg(sort_array(collect_list("id"))).collect()
    )
    assert {pair for *_, members in groups for pair in combinations(members, 2)} == set(
        combinations(range(100), 2)
    )
    assert max(len(members) for *_, members in groups) < 40


def test_simhash_report_matches_brute_force(spark, tmp_path):
    texts = [
        None,
        "",
        " \t",
        "One",
        "one TWO",
        "É é x\x1cy\vz w",
        generate_text(0, 70_000),
    ]
    texts += [
        replace_word(generate_text(seed, 400), index)
        for seed in range(6)
        for index in (0, 0, 50, 200, 399)
    ]
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    groups = reference_connected_components(
        fingerprints, find_hamming_pairs(fingerprints, 3)
    )
    assert len(set(groups.values())) < len(set(fingerprints.values())) - 5
    report = queries.simhash_duplicates(
        spark, write_corpus(tmp_path, documents=list(enumerate(texts)))
    )
    assert collect_sorted_rows(report) == [
        (doc_id, f"{fingerprints[doc_id]:016x}", groups[doc_id])
        for doc_id in fingerprints
    ]


@pytest.mark.parametrize("distance", [1, 3, 4])
@pytest.mark.usefixtures("tiny_pieces")
def test_simhash_anchors_produce_no_false_negatives_or_positives(
    spark, monkeypatch, distance
):
    rng, values = random.Random(distance), []
    for centre in [rng.getrandbits(64) for _ in range(150)] + [2**64 - 1] * 40:
        flipped_bits = rng.sample(range(64), distance + rng.randrange(2))
        values += [centre, centre ^ sum(1 << bit for bit in flipped_bits)]
    fingerprints = dict(enumerate(values))
    monkeypatch.setattr(simhash, "fingerprint", lambda _: col("text").cast("bigint"))
    signed = [str(value - (value >> 63 << 64)) for value in values]
    result = simhash.near_duplicates(
        documents(spark, signed), max_distance=distance, part_rows=5
    )
    expected = reference_connected_components(
        fingerprints, find_hamming_pairs(fingerprints, distance)
    )
    assert dict(result.select("doc_id", "component_id").collect()) == expected


def test_simhash_handles_duplicate_rows_null_ids_and_empty_input(spark):
    rows = [
        (4, "a b c"),
        (4, "a b c"),
        (None, "a b c"),
        (None, "x y z"),
        (2, None),
        (3, ""),
    ]
    result = simhash.near_duplicates(
        documents(spark, rows, fingerprint=1, node=2, component=3)
    )
    assert collect_sorted_rows(result.select("doc_id", "component_id")) == [
        (2, 2),
        (3, 2),
        (4, 4),
        (4, 4),
        (None, 4),
        (None, None),
    ]
    assert simhash.near_duplicates(documents(spark, [])).count() == 0


def test_duplicate_id_does_not_merge_and_null_id_does_not_split_simhash_components(
    spark, monkeypatch
):
    monkeypatch.setattr(simhash, "fingerprint", lambda _: col("text").cast("bigint"))
    rows = [(1, 0b111111), (None, 0b111), (5, 0), (5, -1), (7, -2)]
    docs_df = documents(
        spark, [(doc_id, str(bits)) for doc_id, bits in rows], root="kept"
    )
    assert collect_sorted_rows(
        simhash.near_duplicates(docs_df, carry=["root"])
    ) == in_order(
        (doc_id, bits, *((5, -2) if bits < 0 else (1, 0)), "kept")
        for doc_id, bits in rows
    )


def test_duplicate_id_does_not_merge_embedding_components(spark):
    rows = [
        (1, [1.0, 0.1]),
        (5, [1.0, 0.0]),
        (5, [0.0, 1.0]),
        (7, [0.1, 1.0]),
        (8, [float("nan"), 1.0]),
    ]
    result = embeddings.find_near_duplicates(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    )
    assert collect_sorted_rows(result) == [
        (1, 1, 1, True),
        (5, 1, 1, False),
        (5, 1, 5, True),
        (7, 1, 5, False),
        (8, 0, 8, True),
    ]


@pytest.mark.usefixtures("tiny_pieces")
def test_embedding_components_match_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 24))[np.append(rng.integers(40, size=160), [0] * 80)]
    vectors = centres + 0.33 * rng.normal(size=centres.shape)
    vectors = np.vstack([vectors, vectors[:20], vectors[:5]])
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    groups = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    df = make_df(spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    result = embeddings.find_near_duplicates(
        df, part_rows=12, miss_rate=1e-6, tables_at_once=25
    )
    assert collect_sorted_rows(result) == [
        (i, adjacency[i].sum() - 1, root, i == root) for i, root in groups.items()
    ]


def test_embedding_near_duplicates_handle_edge_case_vectors(spark):
    isolated = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
        [1.0, 1.0, 0.0],
    ]
    connected = [
        (10, [1.0, 1.0]),
        (10, [1.0, 1.0]),
        (11, [1e200, 1e200]),
        (12, [1e-200, 1e-200]),
    ]
    df = make_df(
        spark, [*enumerate(isolated), *connected, (None, [1.0, 1.0])], VECTOR_SCHEMA
    )
    df = df.selectExpr("*", "1 AS digest", "2 AS kept")
    expected = [(i, 0, i, True) for i in [*range(len(isolated)), None]] + [
        (i, 3, 10, i == 10) for i, _ in connected
    ]
    assert collect_sorted_rows(embeddings.find_near_duplicates(df)) == in_order(
        expected
    )


def test_embedding_report_handles_empty_table(spark, tmp_path):
    report = queries.embedding_duplicates(spark, write_corpus(tmp_path))
    assert report.dtypes == [
        ("vec_id", "bigint"),
        ("n_links", "bigint"),
        ("component_id", "bigint"),
        ("kept", "boolean"),
    ]
    assert report.count() == 0
