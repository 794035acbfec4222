"""Score texts with a fitted language model that is too large to broadcast.

The tokens are shuffled to the model instead. Each token is routed to the block that holds its bigram, the block looks
up its words in the vocabulary shards, and the per-block partial sums are aggregated by document. Skewed blocks, such as
one with a very frequent bigram, are salted: the block is replicated into several cells, and documents are
hash-partitioned across them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, greatest, lit
from pyspark.sql.pandas.types import to_arrow_type

from barloom.llm.arrays import (
    serialize_by_destination,
    iter_group_indices,
    serialize_batch,
    compress_integers,
    release_arrow_memory,
    deserialize_batch,
    unpack_numbers,
)
from barloom.llm.language_model import (
    VOCABULARY_SCHEMA,
    LanguageModel,
    ParentRestaurant,
    PitmanYor,
    text_bytes,
)
from barloom.llm.texts import slice_by_bytes, sanitize_text
from barloom.llm.word_pairs import (
    TEXT_BATCH_BYTES,
    UnsortedPairs,
    SortedPairs,
    align_replies,
    shuffle_by_block_group,
    get_block_group_size,
    get_distinct_words,
)

_ROUTED_TOKENS_SCHEMA = (
    "cell bigint, words binary, keys binary, owners binary, ids binary"
)
_REQUEST_SCHEMA = "shard bigint, asked binary, cell bigint"
_REPLY_SCHEMA = "cell bigint, shard bigint, reply binary"
_REQUESTED_WORDS_SCHEMA = pa.schema({"word": pa.int64()})
_WORD_STATS_SCHEMA = VOCABULARY_SCHEMA.remove(0)
_SCORE_COLUMN_TYPES = {
    "n_tokens": "bigint",
    "n_known": "bigint",
    "base_score": "double",
    "score": "double",
}


def score_texts(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute the log-likelihood and perplexity of ``text`` for each ``doc_id``.

    The output columns are ``n_tokens``, including the end-of-text token; ``n_known``, the number of tokens seen in
    training; ``score``, the sum of the log10 predictive probabilities, each averaged over the sampled seating
    arrangements; the corresponding ``perplexity``; and ``base_score``, the same sum under a unigram model with add-one
    smoothing.

    Null texts are treated as empty, and long texts are not truncated. Rows that share an id, including duplicate rows
    and all rows with a null id, are summed as one document. Other columns are ignored, and empty input produces empty
    output.
    """
    id_type = documents.schema["doc_id"].dataType
    num_blocks = model.side**2
    cells_per_token = (
        text_bytes(documents)
        / max(model.parents[0].tokens, 1)
        / (2 * model.prior.block_bytes)
    )
    sized_blocks = model.blocks.withColumn(
        "cells", greatest(ceil(col("tokens") * cells_per_token), lit(1))
    )
    skewed_blocks = sized_blocks.where("cells > 1").select("block", "cells").toArrow()
    cells_per_block = np.ones(num_blocks, np.int64)
    cells_per_block[skewed_blocks["block"].to_numpy()] = skewed_blocks[
        "cells"
    ].to_numpy()
    scorer = _Scorer(model.prior, model.parents, model.side, to_arrow_type(id_type))

    texts = documents.select(
        "doc_id", F.hash("doc_id").alias("salt"), sanitize_text().alias("text")
    )
    router = _TokenRouter(
        model.side, get_block_group_size(model.side), cells_per_block, scorer.id_type
    )
    tokens = texts.mapInArrow(router.send_tokens, _ROUTED_TOKENS_SCHEMA)
    if router.square > 1:
        tokens = shuffle_by_block_group(tokens, "cell", router.send_on)
    requests = tokens.groupBy("cell").applyInArrow(
        lambda cell_tokens: scorer.ask(cell_tokens), _REQUEST_SCHEMA
    )
    replies = requests.groupBy("shard").cogroup(model.vocabulary.groupBy("shard"))
    replies = replies.applyInArrow(
        lambda shard_requests, shard: scorer.answer(shard_requests, shard),
        _REPLY_SCHEMA,
    )
    block_replicas = sized_blocks.selectExpr(
        "*",
        f"explode(sequence(block, block + (cells - 1) * {num_blocks}, {num_blocks})) AS cell",
    )
    partial_sums = tokens.groupBy("cell").cogroup(
        replies.unionByName(block_replicas, True).groupBy("cell")
    )
    output_schema = ", ".join(
        f"{name} {dtype}"
        for name, dtype in {
            "doc_id": id_type.simpleString(),
            **_SCORE_COLUMN_TYPES,
        }.items()
    )
    partial_sums = partial_sums.applyInArrow(
        lambda cell_tokens, model_rows: scorer.partial_sums(cell_tokens, model_rows),
        output_schema,
    )
    totals = partial_sums.groupBy("doc_id").agg(
        *(F.sum(name).alias(name) for name in _SCORE_COLUMN_TYPES)
    )
    return totals.withColumn("perplexity", expr("pow(10, -score / n_tokens)"))


@dataclass(frozen=True)
class _TokenRouter:
    """Routes tokens and their document ids to cells. ``cells`` holds the number of cells per block."""

    side: int
    square: int
    cells: np.ndarray
    id_type: pa.DataType

    def send_tokens(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Serialize the tokens of each slice of texts, by block group for a two-stage shuffle and otherwise by cell."""
        partition_tokens = self._by_square if self.square > 1 else self._by_cell
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"], TEXT_BATCH_BYTES):
                rows = partition_tokens(
                    *UnsortedPairs.of_texts(batch["text"][chunk]),
                    batch[chunk].select(["doc_id", "salt"]),
                )
                yield pa.RecordBatch.from_pylist(list(rows))

    def send_on(self, batch: pa.RecordBatch) -> Iterator[dict]:
        """Repartition tokens from block groups into cells."""
        ids = [
            deserialize_batch(
                payload, pa.schema({"doc_id": self.id_type, "salt": pa.int32()})
            )
            for payload in batch["ids"]
        ]
        offsets = accumulate(map(len, ids), initial=0)
        doc_indices = np.concatenate(
            [
                unpack_numbers(packed) + offset
                for packed, offset in zip(batch["owners"], offsets)
            ]
        )
        unsorted_pairs = UnsortedPairs.of_parts(
            [SortedPairs.read(batch, row) for row in range(len(batch))]
        )
        return self._by_cell(unsorted_pairs, doc_indices, pa.concat_batches(ids))

    def _by_square(
        self,
        unsorted_pairs: UnsortedPairs,
        doc_indices: np.ndarray,
        ids: pa.RecordBatch,
    ) -> Iterator[dict]:
        for block, pairs, token_indices in unsorted_pairs.by_block(
            self.side, self.square
        ):
            yield _serialize_cell(block, pairs, doc_indices[token_indices], ids)

    def _by_cell(
        self,
        unsorted_pairs: UnsortedPairs,
        doc_indices: np.ndarray,
        ids: pa.RecordBatch,
    ) -> Iterator[dict]:
        salts = ids["salt"].to_numpy()
        ids = ids.select(["doc_id"])
        for block, pairs, token_indices in unsorted_pairs.by_block(self.side):
            block_docs = doc_indices[token_indices]
            for replica, indices in iter_group_indices(
                salts[block_docs] % self.cells[block]
            ):
                yield _serialize_cell(
                    block + replica * self.side**2,
                    SortedPairs(pairs.words, pairs.keys[indices]),
                    block_docs[indices],
                    ids,
                )


def _serialize_cell(
    cell: int, pairs: SortedPairs, doc_indices: np.ndarray, ids: pa.RecordBatch
) -> dict:
    encoded = pa.array(doc_indices).dictionary_encode()
    packed_indices = compress_integers(encoded.indices.to_numpy().astype(np.int64))
    return {
        "cell": cell,
        **pairs.packed(),
        "owners": packed_indices,
        "ids": serialize_batch(ids.take(encoded.dictionary)),
    }


@dataclass(frozen=True)
class _Scorer:
    """Grouped Arrow functions for looking up words in vocabulary shards and scoring the tokens of each cell."""

    prior: PitmanYor
    parents: tuple[ParentRestaurant, ...]
    side: int
    id_type: pa.DataType

    def ask(self, cell_tokens: pa.Table) -> pa.Table:
        """Build per-shard lookup requests for the distinct words in a cell."""
        words = get_distinct_words(cell_tokens)
        shards, requests = serialize_by_destination(
            pa.record_batch([words], _REQUESTED_WORDS_SCHEMA), words % self.side**2
        )
        return pa.table(
            {
                "shard": shards,
                "asked": requests,
                "cell": pa.repeat(cell_tokens["cell"][0], len(shards)),
            }
        )

    def answer(self, requests: pa.Table, shard: pa.Table) -> pa.Table:
        """Return one shard's statistics for the words each cell requested. Out-of-vocabulary words get all zeros."""
        release_arrow_memory()
        zeros = [[0] * len(self.parents)]
        oov_row = pa.record_batch([[0], [0], zeros, zeros], VOCABULARY_SCHEMA)
        vocabulary = pa.concat_batches(
            [
                oov_row,
                *(
                    deserialize_batch(payload, VOCABULARY_SCHEMA)
                    for payload in shard["known"]
                ),
            ]
        )
        get_indices = pd.Index(vocabulary["word"].to_numpy()[1:]).get_indexer
        word_stats = vocabulary.select(_WORD_STATS_SCHEMA.names)
        replies = [
            serialize_batch(
                word_stats.take(
                    get_indices(
                        deserialize_batch(words, _REQUESTED_WORDS_SCHEMA)[
                            "word"
                        ].to_numpy()
                    )
                    + 1
                )
            )
            for words in requests["asked"]
        ]
        return requests.select(["cell", "shard"]).append_column(
            "reply", pa.array(replies, pa.binary())
        )

    def partial_sums(self, cell_tokens: pa.Table, model_rows: pa.Table) -> pa.Table:
        """Sum a cell's token counts and scores by document. ``model_rows`` holds its shard replies and its block."""
        if not len(cell_tokens):
            return pa.table({})
        discount = self.prior.discount
        strength = self.prior.strength
        num_samples = len(self.parents)
        words = get_distinct_words(cell_tokens)
        word_stats = align_replies(
            words,
            model_rows.filter(model_rows["shard"].is_valid()),
            _WORD_STATS_SCHEMA,
            self.side**2,
        )
        release_arrow_memory()
        counts = word_stats["count"].to_numpy()
        tables, weights = (
            word_stats[name].values.to_numpy().reshape(-1, num_samples)
            for name in ("tables", "parent_weight")
        )
        backoff_weights = [
            strength + discount * sample_tables for sample_tables in tables.T
        ]
        parent_probs = [
            parent.probability(sample_weights, self.prior)
            for parent, sample_weights in zip(self.parents, weights.T)
        ]
        unigram_log_probs = np.log10(
            (counts + 1) / (self.parents[0].tokens + self.parents[0].distinct_words + 1)
        )
        model_keys, discounted_counts = self._seated(
            model_rows.filter(model_rows["shard"].is_null()), words
        )

        output_batches = []
        for row in range(len(cell_tokens)):
            pairs = SortedPairs.read(cell_tokens, row)
            context, word = map(
                np.searchsorted(words, pairs.words).take, pairs.places()
            )
            token_keys = context * len(words) + word
            pair_indices = np.searchsorted(model_keys, token_keys)
            backoff_mass = (
                sum(
                    backoff[context] * probs[word]
                    for backoff, probs in zip(backoff_weights, parent_probs)
                )
                / num_samples
            )
            probability = (
                np.where(
                    model_keys[pair_indices] == token_keys,
                    discounted_counts[pair_indices],
                    0,
                )
                + backoff_mass
            ) / (strength + counts[context])

            doc_indices, token_metrics = unpack_numbers(cell_tokens["owners"][row]), (
                counts[word] > 0,
                unigram_log_probs[word],
                np.log10(probability),
            )
            n_known, *scores = (
                np.bincount(doc_indices, metric) for metric in token_metrics
            )
            ids = deserialize_batch(
                cell_tokens["ids"][row], pa.schema({"doc_id": self.id_type})
            )["doc_id"]
            output_batches.append(
                pa.record_batch(
                    [ids, np.bincount(doc_indices), n_known.astype(int), *scores],
                    ["doc_id", *_SCORE_COLUMN_TYPES],
                )
            )
        return pa.table(pa.concat_batches(output_batches))

    def _seated(
        self, block: pa.Table, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the keys and discounted counts of the block's bigrams whose words are both in ``words``.

        Keys are built from indices into ``words``. A sentinel key, larger than all others, is appended.
        """
        keys = np.empty(0, np.int64)
        discounted_counts = np.empty(0)
        if len(block):
            pairs = SortedPairs.read(block)
            context, word = map(
                pd.Index(words).get_indexer(pairs.words).astype(np.int32).take,
                pairs.places(),
            )
            matched = (context >= 0) & (word >= 0)
            customers, tables = (
                unpack_numbers(block[name][0])[matched] for name in ("counts", "tables")
            )
            keys = context[matched].astype(np.int64) * len(words) + word[matched]
            discounted_counts = customers - self.prior.discount * tables / len(
                self.parents
            )
        return np.append(keys, len(words) ** 2), np.append(discounted_counts, 0)
