"""Flat NumPy views of Arrow batches and ragged array utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def encode_utf8(column: str) -> Column:
    """Encode a string column as UTF-8 bytes, treating null as the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and the ``len(values) + 1`` offsets of a string or binary column without nulls."""
    _, offset_buffer, data = (binary := values.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of ``data``, split at the element ``offsets``."""
    byte_offsets = (offsets * data.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)],
    )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the list lengths of a numeric list column without nulls."""
    return np.asarray(pc.list_flatten(lists)), np.asarray(
        pc.list_value_length(lists), np.int64
    )


def slices_by_size(values: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Split a string or binary column into slices of about ``max_bytes``. A slice's last value may overrun that."""
    _, offsets = flatten_bytes(values)
    return (
        slice(*bounds)
        for bounds in pairwise([*run_starts(offsets[:-1] // max_bytes), len(values)])
    )


def blocks(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into blocks with about ``max_bytes`` of ``column`` each, to bound task memory."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slices_by_size(batch[column], max_bytes)
    )


def groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """Yield one batch per run of consecutive rows with the same value in the numeric column ``key``."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        for start, stop in pairwise([*run_starts(batch[key].to_numpy()), len(batch)]):
            if buffer and (start or buffer[0][key][0] != batch[key][0]):
                yield pa.concat_batches(buffer)
                buffer = []
            buffer.append(batch[start:stop])
    if buffer:
        yield pa.concat_batches(buffer)


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal ``keys``."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_start


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal ``keys``."""
    return np.flatnonzero(run_start_mask(*keys))


def runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal ``keys``."""
    starts = run_starts(*keys)
    return starts, np.diff(starts, append=len(keys[0]))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment ``lengths`` to offsets, from 0 to the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment ID of each element, given the ``lengths`` of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each pair of ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum ``values`` between consecutive ``offsets``. Empty segments sum to 0."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[offsets])


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit ``values`` with the SplitMix64 finalizer."""
    mixed = values ^ (values >> 30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed
