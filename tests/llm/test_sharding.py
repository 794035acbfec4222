"""Tests for shard assignment, using a global cumulative sum as the reference."""

import zlib
from collections import Counter

import duckdb
import pytest
from pyspark.sql.functions import length, lit, spark_partition_id

from barloom.llm import queries, sharding
from barloom.sources.tables import table_path
from tests.comparing import assert_same_rows
from tests.llm.corpus import documents, generate_text, collect_sorted_rows, write_corpus


@pytest.mark.parametrize("partitions", [1, 37])
def test_shard_report_matches_sql_and_is_balanced(
    spark, configure, tmp_path, partitions
):
    configure({"spark.sql.shuffle.partitions": partitions})
    texts = [None, "", "é😀"] + [
        generate_text(seed % 500, seed % 90) for seed in range(1500)
    ]
    data_dir = write_corpus(
        tmp_path,
        documents=[(i * 7919 % 10007 - 5000, text) for i, text in enumerate(texts)],
    )
    report = queries.balanced_shards(spark, data_dir)
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(data_dir, "documents")).create_view(
            "documents"
        )
        assert_same_rows(
            report.select("doc_id", "size", "shard", "slot"),
            connection.sql(queries.SHARD_ASSIGNMENT_SQL).to_arrow_table(),
        )
    sizes = report.toPandas()
    assert (
        sizes.groupby("shard")["size"].sum() - sizes["size"].sum() / 24
    ).abs().max() <= sizes["size"].max()
    assert (
        sizes[sizes["size"] == 14].text_crc32.isin([zlib.crc32("é😀".encode())]).any()
    )


def test_assign_shards_handles_ties_null_keys_and_column_name_collisions(spark):
    df = documents(
        spark,
        [(1, "same")] * 6 + [(None, "none")] * 2,
        shard="old",
        slot="old",
        rank="kept",
    )
    sharded = sharding.assign_shards(df, 2, sharding.stored_size())
    assert sharded.columns == ["doc_id", "text", "shard", "slot", "rank", "size"]
    expected = [(i // 4, i % 4, None if i < 2 else 1, "kept") for i in range(8)]
    assert (
        collect_sorted_rows(sharded.select("shard", "slot", "doc_id", "rank"))
        == expected
    )


def test_duplicate_rows_are_spread_across_partitions_without_extra_shuffle(
    spark, capsys
):
    duplicates = spark.range(0, 3200, numPartitions=32).selectExpr(
        "7L AS doc_id", "'same' AS text"
    )
    sharded = sharding.assign_shards(duplicates, 4, sharding.stored_size())
    sharded.explain()
    assert "Exchange hashpartitioning(_part_" not in capsys.readouterr().out
    assignments = collect_sorted_rows(
        sharded.select("shard", "slot", spark_partition_id())
    )
    assert [assignment[:2] for assignment in assignments] == [
        divmod(i, 800) for i in range(3200)
    ]
    assert (
        max(Counter(partition_id for *_, partition_id in assignments).values()) <= 2000
    )


def test_assign_shards_handles_oversized_row_null_sizes_and_empty_input(spark):
    df = documents(spark, [None, "x" * 100_000, "y"])
    sharded = sharding.assign_shards(df, 5, length("text"))
    assert collect_sorted_rows(sharded.select("doc_id", "size", "shard", "slot")) == [
        (0, 1, 0, 0),
        (1, 100_000, 2, 0),
        (2, 1, 4, 0),
    ]
    assert (
        sharding.assign_shards(documents(spark, []), 5, sharding.stored_size()).count()
        == 0
    )


def test_large_corpus_sizes_do_not_overflow(spark):
    sharded = sharding.assign_shards(
        spark.range(4), 1_000_000, lit(10**15), order=["id"]
    )
    assert collect_sorted_rows(sharded.select("shard")) == [
        (125_000,),
        (375_000,),
        (625_000,),
        (875_000,),
    ]


def test_write_shards_round_trips_texts(spark, folder):
    texts = [f"text {i:02}" for i in range(30)]
    sharding.write_shards(
        sharding.assign_shards(documents(spark, texts), 3, sharding.stored_size()),
        folder,
    )
    written = collect_sorted_rows(
        spark.read.parquet(folder).select("shard", "slot", "text")
    )
    assert [text for *_, text in written] == texts and Counter(
        shard for shard, *_ in written
    ) == {0: 10, 1: 10, 2: 10}
