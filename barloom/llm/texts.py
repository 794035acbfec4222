"""Helpers for processing and tokenizing text in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from barloom.llm.arrays import release_arrow_memory, find_run_starts
from barloom.session import configured

MEGABYTE = 1 << 20


def sanitize_text(col_name: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(col_name), lit(""))


def arrow_batch_size(
    spark: SparkSession, batch_bytes: int
) -> AbstractContextManager[None]:
    """Return a context manager that limits the Arrow batches sent to Python to about ``batch_bytes`` bytes."""
    return configured(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(batch_bytes)}
    )


def slice_by_bytes(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    """Yield consecutive slices of whole texts, each at most ``chunk_bytes`` bytes excluding its last text."""
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64)
    starts = find_run_starts((np.cumsum(lengths) - lengths) // chunk_bytes).tolist()
    for start, end in pairwise([*starts, len(texts)]):
        yield slice(start, end)
        release_arrow_memory()


def map_text_batches(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = 8 * MEGABYTE,
) -> Column:
    """Apply ``func`` to the ``text`` column in chunks using an Arrow UDF. ``func`` never receives nulls."""

    @arrow_udf(return_type)
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in slice_by_bytes(texts, chunk_bytes)]
        )

    return apply_in_chunks(sanitize_text())


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded tokens of a batch of texts, split on ASCII whitespace. Each text ends with one empty token.

    Attributes:
        distinct: the unique tokens.
        slots: index into ``distinct`` for each token of each text, in order.
        owners: index of the text that each token belongs to.
    """

    distinct: pa.Array
    slots: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize ``texts``, which must not contain nulls."""
        space = pa.scalar(" ", texts.type)
        empty = pa.scalar("", texts.type)
        tokens = pc.ascii_split_whitespace(
            pc.ascii_ltrim_whitespace(pc.binary_join_element_wise(texts, space, empty))
        )
        encoded = tokens.flatten().dictionary_encode()
        text_ids = np.repeat(
            np.arange(len(texts), dtype=np.int32), tokens.value_lengths().to_numpy()
        )
        return cls(encoded.dictionary, encoded.indices.to_numpy(), text_ids)
