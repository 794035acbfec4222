"""Schemas and readers for the input tables of the corpus jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from barloom.llm.bpe import read_ranks
from barloom.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<double>",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings at their stored precision to avoid transferring floats as doubles."""
    return spark.read.parquet(table_path(data_dir, "embeddings")).select(
        "vec_id", "embedding"
    )


def read_vocabulary(
    tokenizer_dir: str | None = None, name: str = "byte_bpe_50k"
) -> dict[bytes, int]:
    """Read token ids from a rank file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return read_ranks(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], f"{name}.tiktoken")
    )
