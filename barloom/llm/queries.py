"""Predefined corpus reports over a directory of input tables, each running one operator with production settings."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from barloom.llm import bpe, chat, embeddings, simhash
from barloom.llm.decontamination import find_leaks
from barloom.llm.language_model import fit_language_model
from barloom.llm.perplexity import score_texts
from barloom.llm.quality import fit_quality, grade_texts
from barloom.llm.secrets import BASE_RULES, SecretLedger
from barloom.llm.sharding import assign_shards, stored_size
from barloom.llm.shuffles import staged
from barloom.llm.tables import read_embeddings, read_table, read_vocabulary
from barloom.llm.texts import MEGABYTE, arrow_batch_size
from barloom.llm.toxicity import fit_toxicity, score_toxicity
from barloom.sources.scratch import new_scratch_path

# DuckDB equivalent of the ``balanced_shards`` assignment, using a single running sum over all rows.
SHARD_ASSIGNMENT_SQL = """
WITH sized AS (SELECT doc_id, coalesce(strlen(text), 0) + 8 AS size FROM documents),
cut AS (
    SELECT *, CAST((2 * sum(size) OVER (ORDER BY doc_id) - size) * 24 // (2 * sum(size) OVER ()) AS INT) AS shard
    FROM sized)
SELECT *, row_number() OVER (PARTITION BY shard ORDER BY doc_id) - 1 AS slot FROM cut"""

_CHAT_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_examples": pa.int64(),
    }
)
_DIGEST_BATCH_SIZE = 1000


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning its token count and digests of the token ids and decoded bytes."""
    ranks = read_vocabulary()
    encoded = bpe.encode(read_table(spark, data_dir, "documents"), ranks)
    with_token_stats = encoded.withColumns(
        {"n_tokens": size("ids").cast("bigint"), "ids_sha256": _hash_token_ids("ids")}
    )
    digests = (
        bpe.decode(with_token_stats, ranks)
        .withColumn("decoded_sha256", sha2("decoded", 256))
        .drop("decoded")
    )
    # Keep Arrow batches small: each task runs two Python workers, one to assemble the ids and one to read them.
    with arrow_batch_size(spark, 2 * MEGABYTE):
        return staged(digests, "token-digests")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings connected by a cosine similarity of at least 0.9, and select one to keep per cluster."""
    return embeddings.find_near_duplicates(
        read_embeddings(spark, data_dir), threshold=0.9
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a quarter of the labels for evaluation."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(4)
    model = fit_toxicity(
        documents, read_table(spark, data_dir, "labels").where(~held_out)
    )
    scored = score_toxicity(documents, model, threshold=0.3)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def chat_example_audit(turns: DataFrame) -> DataFrame:
    """Build training examples and parse them back to summarize each conversation's turns, trainable text and size."""
    examples = chat.build_prefix_examples(turns)
    all_turns = when(col("complete"), chat.parse_turns())
    parsed = examples.withColumns(
        {"turns": all_turns, "loss": chat.extract_trainable_text()}
    )
    parsed = parsed.selectExpr(
        "conv_id",
        "example",
        "part",
        "coalesce(array_size(turns), 0) AS n_turns",
        r"concat_ws('', transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n'))) AS turns",
        "loss",
        "length(text) AS characters",
    )
    sorted_examples = parsed.repartition("conv_id").sortWithinPartitions(
        "conv_id", "example", "part"
    )
    return sorted_examples.mapInArrow(
        _digest_conversations, from_arrow_schema(_CHAT_DIGEST_SCHEMA)
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by a SimHash Hamming distance of at most 3, using three-word shingles."""
    clusters = simhash.near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    ).drop("group_key")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split documents, ordered by id, into 24 shards of nearly equal byte size, with a checksum for each document."""
    checksum = crc32(coalesce("text", lit("")).cast("binary"))
    documents = read_table(spark, data_dir, "documents")
    sizes = documents.select(
        "doc_id", stored_size().alias("size"), checksum.alias("text_crc32")
    )
    return assign_shards(
        sizes, 24, col("size"), order=("doc_id", "text_crc32")
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained on six sevenths of the corpus, and with a unigram baseline."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(7)
    model = fit_language_model(documents.where(~held_out))
    train_tokens = lit(model.parents[0].tokens).cast("bigint").alias("train_tokens")
    return score_texts(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected quality grade, its probability of grade 1 or higher, and whether to keep it."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_quality(documents, read_table(spark, data_dir, "labels"))
    return grade_texts(documents, model).select(
        "doc_id", "expected_grade", "tail_probability", "keep"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document that contains a benchmark item, with the item and the matching passage."""
    return find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan every document into a new ledger, returning all secret spans plus counts and a digest for the base rules."""
    findings = SecretLedger(spark, new_scratch_path(spark, "secret-ledger")).scan(
        read_table(spark, data_dir, "documents")
    )
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return findings.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def _is_held_out(num_folds: int) -> Column:
    """Flag one of ``num_folds`` folds by a checksum of the id, so the split stays stable as the corpus grows."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        2
    )


def _hash_token_ids(column: str) -> Column:
    """Return the SHA-256 of a list of token ids, serialized as little-endian 32-bit integers."""

    @arrow_udf("string")
    def hash_batch(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.values.to_numpy().astype("<u4")
        spans = pairwise(id_lists.offsets.to_pylist())
        return pa.array(
            [hashlib.sha256(ids[start:end]).hexdigest() for start, end in spans],
            pa.string(),
        )

    return hash_batch(column)


def _digest_conversations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute digests incrementally over sorted rows to avoid holding a whole conversation in memory."""
    output_rows: list[dict] = []
    rows = (row for batch in batches for row in batch.to_pylist())
    for conv_id, parts in groupby(rows, itemgetter("conv_id")):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        totals = dict.fromkeys(
            ("n_turns", "loss_chars", "formatted_chars", "n_examples"), 0
        )
        for part in parts:
            turns_hash.update(part["turns"].encode())
            totals["n_turns"] += part["n_turns"]
            totals["formatted_chars"] += part["characters"]
            if part["loss"] is not None:
                loss_hash.update(part["loss"].encode())
                totals["loss_chars"] += len(part["loss"])
                totals["n_examples"] += 1
        digests = {
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
        }
        output_rows.append({"conv_id": conv_id, **totals, **digests})
        if len(output_rows) == _DIGEST_BATCH_SIZE:
            yield pa.RecordBatch.from_pylist(output_rows, _CHAT_DIGEST_SCHEMA)
            output_rows = []
    yield pa.RecordBatch.from_pylist(output_rows, _CHAT_DIGEST_SCHEMA)
