"""Convert raw documents to token ids: filter by quality, deduplicate, decontaminate, redact secrets and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full output
of the previous stage. All stages but the last return the ``documents`` columns. Extra columns are dropped, null text is
treated as an empty string, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    min_by,
    row_number,
    struct,
    xxhash64,
)

from barloom.llm import bpe, simhash
from barloom.llm.decontamination import find_leaks
from barloom.llm.quality import fit_quality, grade_texts
from barloom.llm.secrets import SecretLedger, redacted
from barloom.llm.shuffles import staged
from barloom.llm.tables import read_table, read_vocabulary
from barloom.sources.scratch import release, new_scratch_path

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality model on the ``labels`` table and drop the documents it rates as more likely poor than good."""
    model = fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return grade_texts(docs, model).filter("keep").select(*COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep exactly one row per SimHash group: the document with the smallest id.

    Null ids sort last within a group. Unrelated texts that share an id are all kept.
    """
    keyed = docs.select(
        *COLUMNS, concat_ws(":", "doc_id", xxhash64(*COLUMNS)).alias("row_key")
    )
    grouped = simhash.near_duplicates(
        keyed, shingle_words=3, max_distance=3, carry=["row_key"]
    )
    first_key = min_by("row_key", struct(col("doc_id").isNull(), "doc_id", "row_key"))
    canonical_keys = grouped.groupBy("group_key").agg(first_key.alias("row_key"))
    # Exact duplicates are dropped map-side before the shuffle, and the join reuses that shuffle.
    ranked = keyed.withColumn(
        "copy", row_number().over(Window.partitionBy("row_key").orderBy(*COLUMNS[1:]))
    )
    return ranked.filter("copy = 1").join(canonical_keys, "row_key").select(*COLUMNS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain an item from the ``benchmark`` table."""
    keyed = docs.select(*COLUMNS, xxhash64("doc_id", "text").alias("row_key"))
    leaks = find_leaks(
        keyed.selectExpr("row_key AS doc_id", "text"),
        read_table(spark, sf_dir, "benchmark"),
    )
    return keyed.join(
        leaks.selectExpr("doc_id AS row_key"), "row_key", "left_anti"
    ).select(*COLUMNS)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars``. Documents without secrets are unchanged."""
    scanned_docs = SecretLedger(spark, new_scratch_path(spark, "secret-ledger")).scan(
        docs.select(*COLUMNS)
    )
    redacted_docs = scanned_docs.withColumn("text", redacted())
    return redacted_docs.withColumn(
        "n_chars", expr("if(size(spans) > 0, length(text), n_chars)")
    ).select(*COLUMNS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, its token count and the SHA-256 digest of the decoded text."""
    encoded = bpe.encode(docs, read_vocabulary(), with_decoded=True)
    return encoded.selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "ids AS token_ids",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scans", redact_secrets),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        previous = docs
        docs = staged(stage(spark, docs, sf_dir), name)
        release(previous)
    return docs
