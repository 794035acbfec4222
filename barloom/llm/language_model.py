"""A hierarchical Pitman-Yor bigram language model, fitted by Gibbs sampling on the full corpus.

In the Chinese restaurant process representation, each context (the previous word) is a restaurant whose customers are
the words that follow it. Each table contributes one customer to a parent restaurant shared by all contexts. The
parent's base distribution is uniform over the vocabulary plus one unknown word.

Each Gibbs sweep has two phases. First, each bigram block resamples its table counts and reports them to each word's
shard. The shards then resample the parent restaurant and reply with each word's parent probability and the auxiliary
variable of that word's own restaurant. As is usual in distributed samplers, parent probabilities are held fixed during
a sweep. Only the parent's totals are collected to the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from barloom.llm.arrays import (
    serialize_by_destination,
    serialize_batch,
    compress_integers,
    release_arrow_memory,
    deserialize_batch,
    unpack_numbers,
)
from barloom.llm.seating import TableSampler
from barloom.llm.shuffles import staged
from barloom.llm.texts import MEGABYTE, arrow_batch_size, sanitize_text
from barloom.llm.word_pairs import (
    BLOCK_SCHEMA,
    TEXT_BATCH_BYTES,
    SortedPairs,
    count_pairs,
    align_replies,
)
from barloom.sources.scratch import release

# Per-word shard state: the word's count and, for each sample, its restaurant's table count and its parent weight.
VOCABULARY_SCHEMA = pa.schema(
    {
        "word": pa.int64(),
        "count": pa.int64(),
        "tables": pa.list_(pa.int64()),
        "parent_weight": pa.list_(pa.float64()),
    }
)
_REPORT_SCHEMA = pa.schema(
    {
        "word": pa.int64(),
        "count": pa.int64(),
        "tables": pa.int64(),
        "parent_customers": pa.int64(),
    }
)
_REPLY_SCHEMA = pa.schema({"auxiliary": pa.float32(), "parent_weight": pa.float64()})
_TOTAL_COLUMNS = ("tokens", "distinct_words", "customers", "tables")
_CONTEXT_DRAWS = 1
_SHARD_DRAWS = 2
_PARENT_DRAW = 3
_SHORTEST_SIDE, _LONGEST_SIDE = 5, 2048


@dataclass(frozen=True)
class PitmanYor:
    """Pitman-Yor hyperparameters and Gibbs sampler settings.

    Attributes:
        discount: together with ``strength``, defines the prior for every restaurant.
        burn_in: number of initial sweeps to discard. Table counts start at their prior expectation, so few are needed.
        samples: number of sweeps after burn-in over which the predictive probabilities are averaged.
        block_bytes: target bytes of text per grid block. The grid ranges from 5 x 5 to 2048 x 2048 blocks.
    """

    discount: float = 0.75
    strength: float = 1.0
    burn_in: int = 2
    samples: int = 3
    seed: int = 7
    block_bytes: int = 40 * MEGABYTE

    def __post_init__(self) -> None:
        if not (
            0 < self.discount < 1
            and self.strength > 0
            and self.burn_in >= 0
            and self.samples > 0
        ):
            raise ValueError(
                f"the discount must lie between 0 and 1, and strength and samples be positive: {self}"
            )


@dataclass(frozen=True)
class ParentRestaurant:
    """Training corpus size and the parent restaurant's customer and table counts after one sweep."""

    tokens: int
    distinct_words: int
    customers: int
    tables: int

    def probability(self, weights: np.ndarray, prior: PitmanYor) -> np.ndarray:
        """Return predictive word probabilities from ``weights``, each word's ``customers - discount * tables``."""
        base_weight = (prior.strength + prior.discount * self.tables) / (
            self.distinct_words + 1
        )
        return (weights + base_weight) / (prior.strength + self.customers)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted Pitman-Yor bigram language model.

    Attributes:
        blocks: bigrams with their counts, and their ``tables`` summed over the samples.
        vocabulary: one row per ``shard``, with a serialized ``VOCABULARY_SCHEMA`` batch in ``known``.
        parents: the parent restaurant of each sample.
    """

    prior: PitmanYor
    side: int
    blocks: DataFrame
    vocabulary: DataFrame
    parents: tuple[ParentRestaurant, ...]


def text_bytes(documents: DataFrame) -> int:
    """Return the total size of all texts in bytes, including one byte per text for its end token."""
    return documents.selectExpr(
        "coalesce(sum(octet_length(text)), 0) + count(*)"
    ).first()[0]


def fit_language_model(
    documents: DataFrame, prior: PitmanYor = PitmanYor()
) -> LanguageModel:
    """Fit the model on every token in the ``text`` column. The result is independent of input partitioning.

    Null texts are treated as empty and contribute only an end token. Duplicate rows are each counted, and other columns
    are ignored. With no input rows, the vocabulary contains only the unknown word, which has probability 1.
    """
    grid_size = min(
        max(
            math.ceil(math.sqrt(text_bytes(documents) / prior.block_bytes)),
            _SHORTEST_SIDE,
        ),
        _LONGEST_SIDE,
    )
    with arrow_batch_size(documents.sparkSession, TEXT_BATCH_BYTES):
        pair_counts_df = staged(
            count_pairs(documents.select(sanitize_text().alias("text")), grid_size),
            "word-pairs",
        )
    sweeps = [_Sweep(prior, grid_size**2, 0, None)]
    state_dfs = []
    for sweep_number in range(1, prior.burn_in + prior.samples + 2):
        state_dfs.append(
            _compute_next_state(
                sweeps[-1], pair_counts_df, state_dfs[-1] if state_dfs else None
            )
        )
        totals = (
            state_dfs[-1]
            .select(*(coalesce(F.sum(name), lit(0)) for name in _TOTAL_COLUMNS))
            .first()
        )
        sweeps.append(
            _Sweep(prior, grid_size**2, sweep_number, ParentRestaurant(*totals))
        )
        release(*state_dfs[: -prior.samples - 1])

    def sum_table_counts(row: pa.Table, replies: pa.Table) -> pa.Table:
        """Sum table counts over the retained sweeps. Recomputing them from the replies is cheaper than storing them."""
        pairs = SortedPairs.read(row)
        reply_sweeps = replies["sweep"].to_numpy()
        table_counts = sum(
            sweep.seat(row, pairs, replies.filter(reply_sweeps == sweep.number - 1))
            for sweep in retained_sweeps
        )
        return row.append_column("tables", [[compress_integers(table_counts)]])

    retained_sweeps = sweeps[-prior.samples - 1 : -1]
    replies_df = reduce(DataFrame.union, state_dfs[-prior.samples - 1 : -1]).filter(
        "block IS NOT NULL"
    )
    blocks = pair_counts_df.groupBy("block").cogroup(replies_df.groupBy("block"))
    blocks = staged(
        blocks.applyInArrow(sum_table_counts, f"{BLOCK_SCHEMA}, tables binary"),
        "seatings",
    )
    samples_df = reduce(DataFrame.union, state_dfs[-prior.samples :]).filter(
        "block IS NULL"
    )
    vocabulary_df = samples_df.groupBy("shard").applyInArrow(
        _merge_samples, "shard bigint, known binary"
    )
    vocabulary_df = staged(vocabulary_df, "vocabulary")
    release(pair_counts_df, *state_dfs)
    return LanguageModel(
        prior,
        grid_size,
        blocks,
        vocabulary_df,
        tuple(sweep.parent for sweep in sweeps[-prior.samples :]),
    )


def _compute_next_state(
    sweep: _Sweep, blocks_df: DataFrame, state_df: DataFrame | None
) -> DataFrame:
    """Run one sweep and return each shard's ``reply`` to each block, plus a state row per shard with a null block."""
    schema = "shard bigint, report binary, block bigint"
    if state_df is None:
        reports_df = blocks_df.groupBy("block").applyInArrow(
            lambda row: sweep.report(row, None), schema
        )
    else:
        cogrouped = blocks_df.groupBy("block").cogroup(
            state_df.filter("block IS NOT NULL").groupBy("block")
        )
        reports_df = cogrouped.applyInArrow(
            lambda row, replies: sweep.report(row, replies), schema
        )
    schema = (
        ", ".join(
            f"{name} bigint" for name in ("sweep", "shard", "block", *_TOTAL_COLUMNS)
        )
        + ", reply binary"
    )
    return staged(
        reports_df.groupBy("shard").applyInArrow(
            lambda reports: sweep.reply(reports), schema
        ),
        "sweep",
    )


@dataclass(frozen=True)
class _Sweep:
    """One Gibbs sweep, starting from the previous sweep's ``parent`` state. Sweep 0 initializes the table counts."""

    prior: PitmanYor
    shards: int
    number: int
    parent: ParentRestaurant | None

    def seat(
        self, row: pa.Table, pairs: SortedPairs, replies: pa.Table | None
    ) -> np.ndarray:
        """Sample the table count of each bigram in the block, or initialize the counts if ``replies`` is None."""
        release_arrow_memory()
        customer_counts = unpack_numbers(row["counts"][0])
        if replies is None:
            return np.rint(customer_counts**self.prior.discount).astype(np.int64)
        auxiliary, weights = (
            column.to_numpy()
            for column in align_replies(
                pairs.words, replies, _REPLY_SCHEMA, self.shards
            )
        )
        # Only repeated bigrams need sampling. Most occur once, and so have exactly one table.
        table_counts = np.ones_like(customer_counts)
        repeated_idx = np.flatnonzero(customer_counts > 1)
        context_idx, word_idx = SortedPairs(
            pairs.words, pairs.keys[repeated_idx]
        ).places()
        rates = (
            self.prior.discount
            * auxiliary[context_idx]
            * self.parent.probability(weights[word_idx], self.prior)
        )
        rng = self._random(_CONTEXT_DRAWS, row["block"][0].as_py())
        table_counts[repeated_idx] = TableSampler(self.prior.discount).draw(
            customer_counts[repeated_idx], rates, rng
        )
        return table_counts

    def report(self, row: pa.Table, replies: pa.Table | None) -> pa.Table:
        """Resample one block and return its per-word token and table counts, partitioned by shard."""
        pairs = SortedPairs.read(row)
        table_counts, (context_idx, word_idx) = (
            self.seat(row, pairs, replies),
            pairs.places(),
        )
        agg_inputs = (
            (word_idx, unpack_numbers(row["counts"][0])),
            (context_idx, table_counts),
            (word_idx, table_counts),
        )
        totals = [
            np.bincount(idx, values, len(pairs.words)).astype(np.int64)
            for idx, values in agg_inputs
        ]
        shards, reports = serialize_by_destination(
            pa.record_batch([pairs.words, *totals], _REPORT_SCHEMA),
            pairs.words % self.shards,
        )
        return pa.table(
            {
                "shard": shards,
                "report": reports,
                "block": pa.repeat(row["block"][0], len(shards)),
            }
        )

    def reply(self, reports: pa.Table) -> pa.Table:
        """Resample one shard of the parent restaurant and return its state and a reply for each reporting block."""
        shard = reports["shard"][0].as_py()
        prior = self.prior
        batches = [
            deserialize_batch(report, _REPORT_SCHEMA) for report in reports["report"]
        ]
        reported_words, *count_columns = (
            column.to_numpy() for column in pa.concat_batches(batches)
        )
        words, word_idx = np.unique(reported_words, return_inverse=True)
        word_counts, table_counts, customer_counts = (
            np.bincount(word_idx, values).astype(np.int64) for values in count_columns
        )

        rng = self._random(_SHARD_DRAWS, shard)
        shape = prior.strength / prior.discount
        if self.parent is None:
            parent_table_counts = np.ones_like(customer_counts)
        else:
            # All shards use the same seed for this draw so that they agree on the parent's auxiliary variable.
            auxiliary = self._random(_PARENT_DRAW, 0).gamma(shape + self.parent.tables)
            rate = prior.discount * auxiliary / (self.parent.distinct_words + 1)
            parent_table_counts = TableSampler(prior.discount).draw(
                customer_counts, np.full(len(words), rate), rng
            )
        weights = customer_counts - prior.discount * parent_table_counts

        reply_batch = pa.record_batch(
            [rng.gamma(shape + table_counts).astype(np.float32), weights], _REPLY_SCHEMA
        )
        replies = [
            serialize_batch(reply_batch.take(idx))
            for idx in np.split(word_idx, np.cumsum(list(map(len, batches)))[:-1])
        ]
        totals = (
            word_counts.sum(),
            len(words),
            customer_counts.sum(),
            parent_table_counts.sum(),
        )
        return pa.table(
            {
                "sweep": [self.number] * (len(replies) + 1),
                "shard": [shard] * (len(replies) + 1),
                "block": [None, *reports["block"].to_pylist()],
                **{
                    name: [total] + [None] * len(replies)
                    for name, total in zip(_TOTAL_COLUMNS, totals)
                },
                "reply": [
                    _serialize_vocabulary(
                        words, word_counts, [table_counts], [weights]
                    ),
                    *replies,
                ],
            }
        )

    def _random(self, stream_id: int, partition_id: int) -> np.random.Generator:
        return np.random.default_rng(
            [self.prior.seed, self.number, stream_id, partition_id]
        )


def _serialize_vocabulary(
    words, word_counts, table_counts: list, weights: list
) -> bytes:
    offsets = np.arange(len(words) + 1, dtype=np.int32) * len(table_counts)
    list_columns = [
        pa.ListArray.from_arrays(offsets, np.column_stack(samples).ravel())
        for samples in (table_counts, weights)
    ]
    return serialize_batch(
        pa.record_batch([words, word_counts, *list_columns], VOCABULARY_SCHEMA)
    )


def _merge_samples(rows: pa.Table) -> pa.Table:
    samples = [
        deserialize_batch(payload, VOCABULARY_SCHEMA)
        for payload in rows.sort_by("sweep")["reply"]
    ]
    table_counts, weights = (
        [sample[name].values for sample in samples]
        for name in ("tables", "parent_weight")
    )
    merged_payload = _serialize_vocabulary(
        samples[0]["word"], samples[0]["count"], table_counts, weights
    )
    return pa.table({"shard": rows["shard"][:1], "known": [merged_payload]})
