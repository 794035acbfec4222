"""Array helpers for code that runs inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
import zstandard


def ranges(starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Many integer ranges laid end to end: the number of the range that each element is in, and its value."""
    owners = np.repeat(np.arange(len(lengths)), lengths)
    return owners, np.arange(len(owners)) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """The positions at which a run of equal rows starts."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(changed)


def sorted_distinct(arrays: Sequence[np.ndarray]) -> np.ndarray:
    """Every value of some arrays once, in ascending order."""
    values = np.concatenate(arrays)
    values.sort()
    return values[find_run_starts(values)]


def iter_group_indices(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each distinct key, none of which may be negative, with its positions; both in ascending order."""
    order = np.argsort(
        keys.astype(np.min_scalar_type(keys.max(initial=0))), kind="stable"
    )
    starts = find_run_starts(keys[order])
    return zip(keys[order[starts]].tolist(), np.split(order, starts)[1:])


def hash_values(values: Iterable[bytes]) -> np.ndarray:
    """An unsigned 64-bit hash of each value, the same in every process."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64)


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The hash of each ordered pair of unsigned 64-bit values."""
    # The multipliers are those of the SplitMix64 generator.
    mixed = (first * np.uint64(0x9E3779B97F4A7C15) + second) * np.uint64(
        0xBF58476D1CE4E5B9
    )
    return mixed ^ (mixed >> np.uint64(31))


def release_arrow_memory() -> None:
    """Give back what Arrow has freed. It would keep that, where NumPy cannot use it, as long as the worker lives."""
    pa.default_memory_pool().release_unused()


def serialize_batch(rows: pa.RecordBatch) -> bytes:
    """Rows as one compressed value. Small rows that share a destination shuffle far more cheaply this way."""
    return zstandard.compress(rows.serialize(), 1)


def deserialize_batch(bundle: pa.Scalar, schema: pa.Schema) -> pa.RecordBatch:
    """The rows that ``pack`` put into a value."""
    return pa.ipc.read_record_batch(
        pa.py_buffer(zstandard.decompress(bundle.as_buffer())), schema
    )


def compress_integers(numbers: np.ndarray) -> bytes:
    """64-bit integers, compressed byte plane by byte plane so that small ones take little room."""
    return zstandard.compress(numbers.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpack_numbers(packed: pa.Scalar) -> np.ndarray:
    """The integers that ``pack_numbers`` was given, as signed ones."""
    planes = np.frombuffer(zstandard.decompress(packed.as_buffer()), np.uint8).reshape(
        8, -1
    )
    return planes.T.ravel().view(np.int64)


def serialize_by_destination(
    rows: pa.RecordBatch, destinations: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """The distinct destinations in ascending order, and the rows bound for each, packed in their given order."""
    packed = {
        destination: serialize_batch(rows.take(members))
        for destination, members in iter_group_indices(destinations)
    }
    return np.fromiter(packed, np.int64), pa.array(packed.values(), pa.binary())


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Recut batches that are sorted by numeric keys so that no group is divided; each comes with its group starts."""
    unfinished: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*unfinished, batch])
        starts = find_run_starts(*(rows[key].to_numpy() for key in keys))
        unfinished = [rows.slice(starts[-1])]
        if len(starts) > 1:
            yield rows.slice(0, starts[-1]), starts[:-1]
    for rows in unfinished:
        yield rows, np.zeros(1, np.int64)
