"""NumPy helpers over Arrow batches, for counting and matrix operations that are slow as SQL expressions."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

# Partial sums up to this total size are collected directly; larger ones are first reduced with a shuffle.
MAX_COLLECTED_BYTES = 128 << 20

# Approximate number of dot products per block, chosen so that a block fits in the CPU cache.
_MAX_MATRIX_ENTRIES = 1 << 17

# With fewer rows per block, reading the target matrix takes longer than the multiplication itself.
_MIN_BLOCK_ROWS = 256

_SLICE_SIZE = 1 << 14
_SLICE_SCHEMA = "start bigint, numbers binary"


def to_unit_vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of valid vectors to a float64 matrix with L2-normalized rows."""
    matrix = np.asarray(pc.list_flatten(column), dtype=np.float64).reshape(
        len(column), -1
    )
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def find_top_k_matches(
    queries: np.ndarray, targets: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and scores of the top ``k`` ``targets`` by dot product for each row of ``queries``."""
    indices = np.empty((len(queries), k), np.int32)
    top_scores = np.empty((len(queries), k))
    block_rows = 1 + _MAX_MATRIX_ENTRIES // len(targets)
    for start in range(0, len(queries), block_rows):
        scores = queries[start : start + block_rows] @ targets.T
        rows = np.arange(len(scores))
        for rank in range(k):
            best = scores.argmax(axis=1)
            indices[start + rows, rank], top_scores[start + rows, rank] = (
                best,
                scores[rows, best],
            )
            scores[rows, best] = -np.inf
    return indices, top_scores


def find_best_match(queries: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of the most similar target for each query. All vectors must have unit length.

    Scores are computed in float32; near ties are rescored at full precision with :func:`find_top_k_matches`.
    """
    indices = np.empty(len(queries), np.int32)
    margins = np.empty(len(queries))
    targets_f32 = targets.astype(np.float32).T
    block_rows = max(_MIN_BLOCK_ROWS, _MAX_MATRIX_ENTRIES // len(targets))
    for start in range(0, len(queries), block_rows):
        scores = queries[start : start + block_rows].astype(np.float32) @ targets_f32
        rows = np.arange(len(scores))
        best = scores.argmax(axis=1)
        best_scores, scores[rows, best] = scores[rows, best], -np.inf
        indices[start + rows], margins[start + rows] = best, best_scores - scores.max(
            axis=1
        )
    is_near_tie = margins <= 2 * (targets.shape[1] + 2) * np.finfo(np.float32).eps
    indices[is_near_tie] = find_top_k_matches(queries[is_near_tie], targets, 1)[
        0
    ].ravel()
    return indices


def tokenize_batch(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize a column of lower-cased texts using the same rules as ``functions.text.tokens``.

    Returns the vocabulary and, for every token in order, its row index and its vocabulary index.
    """
    # Replacing separators with spaces and then splitting is much faster than matching each word with a regex.
    token_lists = pc.ascii_split_whitespace(
        pc.replace_substring_regex(texts, r"[^ \p{L}\p{N}]+", " ")
    )
    words = pc.list_flatten(token_lists)
    is_word = pc.binary_length(words).to_numpy() > 0
    encoded = words.filter(is_word).dictionary_encode()
    return (
        encoded.dictionary,
        get_parent_indices(token_lists)[is_word],
        encoded.indices.to_numpy().astype(np.int64),
    )


def get_parent_indices(lists: pa.Array) -> np.ndarray:
    """Return the parent row index of each element of a list column, in flattened order."""
    return np.repeat(
        np.arange(len(lists)), pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal ``values``, followed by the exclusive end of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def factorize_columns(batch: pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    """Return a zero-based group ID for each row's values in ``columns``. Null is treated as a regular value."""
    group_ids = np.zeros(len(batch), np.int64)
    for name in columns:
        codes = batch[name].dictionary_encode(null_encoding="encode").indices.to_numpy()
        group_ids = np.unique(group_ids * len(batch) + codes, return_inverse=True)[1]
    return group_ids


def list_contains(lists: pa.Array, value: str | int) -> np.ndarray:
    """Return a boolean mask of the rows whose list contains ``value``."""
    mask = np.zeros(len(lists), bool)
    mask[
        get_parent_indices(lists)[np.asarray(pc.equal(pc.list_flatten(lists), value))]
    ] = True
    return mask


def build_membership_lookup(lists: pa.Array) -> Callable[[str], np.ndarray]:
    """Index ``lists`` once and return a function equivalent to :func:`list_contains` for repeated lookups."""
    encoded = pc.list_flatten(lists).dictionary_encode()
    order = np.argsort(codes := encoded.indices.to_numpy())
    row_indices = np.split(
        get_parent_indices(lists)[order], find_run_boundaries(codes[order])[1:]
    )
    rows_by_value = dict(zip(encoded.dictionary.to_pylist(), row_indices))

    def contains(value: str) -> np.ndarray:
        mask = np.zeros(len(lists), bool)
        mask[rows_by_value.get(value, [])] = True
        return mask

    return contains


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert ``matrix`` to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def sum_over_batches(
    df: DataFrame,
    shape: tuple[int, ...],
    add_batch: Callable[[np.ndarray, pa.RecordBatch], None],
) -> np.ndarray:
    """Aggregate ``df`` into a fixed-size array in one pass; ``add_batch(total, batch)`` accumulates in place."""
    spark = df.sparkSession
    size = math.prod(shape)
    num_tasks = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )

    def make_aggregator(
        accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
    ) -> Callable:
        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = np.zeros(shape)
            for batch in batches:
                accumulate(total, batch)
            for start in range(0, size, _SLICE_SIZE):
                values = total.reshape(-1)[start : start + _SLICE_SIZE]
                if values.any():
                    yield pa.record_batch(
                        {"start": [start], "numbers": [values.tobytes()]}
                    )

        return sum_partition

    partial_sums = df.coalesce(num_tasks).mapInArrow(
        make_aggregator(add_batch), _SLICE_SCHEMA
    )
    if num_tasks * size * 8 > MAX_COLLECTED_BYTES:
        partial_sums = partial_sums.repartition("start").mapInArrow(
            make_aggregator(_add_slices), _SLICE_SCHEMA
        )
    result = np.zeros(shape)
    for batch in partial_sums.toArrow().to_batches():
        _add_slices(result, batch)
    return result


def _add_slices(total: np.ndarray, slices: pa.RecordBatch) -> None:
    for start, values in zip(
        slices["start"].to_pylist(), slices["numbers"], strict=True
    ):
        total.reshape(-1)[start : start + _SLICE_SIZE] += np.frombuffer(
            values.as_buffer()
        )
