"""Exact word co-occurrence counts, computed without exploding each text into thousands of pair rows.

Each task pre-aggregates the pairs in a block of texts locally. Pairs are partitioned by their rarer word, and a block's
counts are shuffled as one compressed row per vocabulary partition. One task per partition then merges the counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemart.batches import get_parent_indices, find_run_boundaries
from casemart.functions.text import tokens
from casemart.runtime import materialize

# Pairs among this many of the most frequent words are counted in a dense matrix. All others are counted by sorting.
COMMON_WORDS = 1_024

# A task flushes a block once it has buffered this many first occurrences, or may have this many pairs to sort.
MENTIONS_PER_BLOCK = 3_000_000
PAIRS_PER_TASK = 8_000_000

# Texts are processed in chunks of about this many tokens.
_TOKENS_PER_CHUNK = 50_000

_PACKED_SCHEMA = "part int, all_meetings bigint, words array<bigint>, totals array<bigint>, size bigint, pairs binary"


def count_cooccurrences(
    texts: DataFrame,
    text: str,
    holders: DataFrame,
    window_size: int,
    doubt: float,
    min_lift: float,
) -> tuple[DataFrame, DataFrame]:
    """Return the ``count`` for each pair of word hashes ``a`` and ``b``, and each ``word``'s ``total`` over all pairs.

    Two words co-occur if their first occurrences in a text are in different sentences and at most ``window_size``
    distinct words apart. A pair is pruned only if its count, minus ``doubt`` standard deviations, is guaranteed to be
    below ``min_lift`` times the count expected by chance. ``holders`` gives the document frequency (``count``) of each
    ``term`` and is used only to plan the computation.
    """
    common_words = (
        holders.orderBy(F.desc("count"))
        .limit(COMMON_WORDS)
        .select(F.xxhash64("term"), "count")
        .collect()
    )
    num_occurrences = holders.agg(F.sum("count")).first()[0] or 0
    max_rare_pairs = (
        2 * window_size * (num_occurrences - sum(count for _, count in common_words))
    )
    num_partitions = (
        1
        + (
            max_rare_pairs
            + num_occurrences // MENTIONS_PER_BLOCK * COMMON_WORDS**2 // 2
        )
        // PAIRS_PER_TASK
    )
    common_hashes = np.array(sorted({word for word, _ in common_words}), np.int64)
    counter = _CooccurrenceCounter(
        common_hashes,
        num_partitions,
        window_size,
        doubt,
        min_lift,
        MENTIONS_PER_BLOCK,
        PAIRS_PER_TASK,
    )

    sentences = F.transform(
        F.split(text, r"[.!?\n]"),
        lambda sentence: F.transform(tokens(sentence), lambda w: F.xxhash64(w)),
    )
    packed = texts.select(sentences.alias("sentences")).mapInArrow(
        counter.count_blocks, _PACKED_SCHEMA
    )
    merged = packed.repartitionById(num_partitions, "part").mapInArrow(
        counter.add_up, "a bigint, b bigint, count bigint"
    )
    counts = materialize(merged)
    return counts.filter("b IS NOT NULL"), materialize(
        counts.filter("b IS NULL").selectExpr("a word", "count total")
    )


class _CooccurrenceCounts(NamedTuple):
    """Sparse square matrix over ``words``, with per-word ``totals`` and pair ``counts`` at flat indices ``keys``."""

    words: np.ndarray
    totals: np.ndarray
    keys: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class _CooccurrenceCounter:
    """Map and reduce steps of the co-occurrence count, run on the executors."""

    common: np.ndarray
    parts: int
    reach: int
    doubt: float
    min_lift: float
    max_mentions: int
    max_pairs: int

    def count_blocks(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Count the pairs in each block of texts and yield one packed row per vocabulary partition."""
        buffer = []
        num_occurrences = 0
        estimated_pairs = 0
        for texts in _iter_text_chunks(batches):
            words, min_offsets, max_offsets = _find_first_occurrences(texts, self.reach)
            buffer.append((words, min_offsets, max_offsets))
            num_occurrences += len(words)
            estimated_pairs += (
                2 * self.reach * pc.is_in(words, pa.array(self.common)).false_count
            )
            if (
                num_occurrences >= self.max_mentions
                or estimated_pairs >= self.max_pairs
            ):
                yield from self._pack(self._count(*map(np.concatenate, zip(*buffer))))
                buffer = []
                num_occurrences = 0
                estimated_pairs = 0
        if num_occurrences:
            yield from self._pack(self._count(*map(np.concatenate, zip(*buffer))))

    def add_up(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Merge one partition's counts and yield its candidate pairs, then its word totals as rows with null ``b``."""
        buffer = []
        pending_pairs = 0
        total_cooccurrences = 0
        for row in (row for batch in batches for row in batch.to_struct_array()):
            partition_id = row["part"].as_py()
            size = row["size"].as_py()
            decompressed = pa.decompress(row["pairs"].as_buffer(), 16 * size, "zstd")
            key_deltas, counts = np.frombuffer(decompressed, np.int64).reshape(2, size)
            words, totals = (
                row[name].values.to_numpy() for name in ("words", "totals")
            )
            buffer.append(
                _CooccurrenceCounts(words, totals, key_deltas.cumsum(), counts)
            )
            total_cooccurrences += row["all_meetings"].as_py()
            if (pending_pairs := pending_pairs + size) >= self.max_pairs:
                buffer, pending_pairs = [_merge_counts(buffer)], 0
        if buffer:
            words, totals, keys, counts = _merge_counts(buffer)
            a, b = np.divmod(keys, len(words))
            # Totals for words in other partitions may be undercounted here, which only makes pruning more conservative.
            lift = (
                (counts - self.doubt * np.sqrt(counts))
                * total_cooccurrences
                / totals[a]
                / totals[b]
                / self.min_lift
            )
            is_candidate = lift > 1 - 1e-9
            in_partition = words % self.parts == partition_id
            yield pa.record_batch(
                {
                    "a": words[a[is_candidate]],
                    "b": words[b[is_candidate]],
                    "count": counts[is_candidate],
                }
            )
            yield pa.record_batch(
                {
                    "a": words[in_partition],
                    "b": pa.nulls(in_partition.sum(), pa.int64()),
                    "count": totals[in_partition],
                }
            )

    def _count(
        self, occurrences: np.ndarray, min_offsets: np.ndarray, max_offsets: np.ndarray
    ) -> _CooccurrenceCounts:
        # Any two words have the same relative order in every block, so a pair always gets the same partition key.
        words = np.append(
            self.common, np.setdiff1d(pc.unique(occurrences), self.common)
        )
        ids = pc.index_in(occurrences, pa.array(words)).to_numpy()
        num_common = len(self.common)
        matrix = np.zeros(num_common * num_common + 1, np.int64)
        rare_keys = [np.empty(0, np.int64)]
        for start in range(0, len(ids), _TOKENS_PER_CHUNK):
            chunk = slice(start, start + _TOKENS_PER_CHUNK)
            context_sizes = np.maximum(max_offsets[chunk] - min_offsets[chunk] + 1, 0)
            base_indices = (
                start
                + np.arange(len(context_sizes))
                + min_offsets[chunk]
                - (context_sizes.cumsum() - context_sizes)
            )
            word_ids = ids[chunk].repeat(context_sizes)
            context_ids = ids[
                base_indices.repeat(context_sizes) + np.arange(context_sizes.sum())
            ]
            high = np.maximum(word_ids, context_ids)
            low = np.minimum(word_ids, context_ids)
            np.add.at(
                matrix,
                np.minimum(
                    np.minimum(high, num_common) * num_common + low,
                    num_common * num_common,
                ),
                1,
            )
            rare_indices = np.flatnonzero(high >= num_common)
            rare_keys.append(
                high[rare_indices].astype(np.int64) * len(words) + low[rare_indices]
            )
        common_keys, (keys, counts) = np.flatnonzero(matrix[:-1]), np.unique(
            np.concatenate(rare_keys), return_counts=True
        )
        keys, counts = np.append(
            common_keys // num_common * len(words) + common_keys % num_common, keys
        ), np.append(matrix[common_keys], counts)
        totals = sum(
            _sum_by_index(word_indices, counts, len(words))
            for word_indices in np.divmod(keys, len(words))
        )
        return _CooccurrenceCounts(words, totals, keys, counts)

    def _pack(self, block: _CooccurrenceCounts) -> Iterator[pa.RecordBatch]:
        num_words = len(block.words)
        partition_ids = block.words % self.parts
        total_cooccurrences = block.totals.sum()
        boundaries = block.keys.searchsorted(np.arange(num_words + 1) * num_words)
        partition_order = np.argsort(partition_ids)
        for partition_id, (start, stop) in enumerate(
            pairwise(
                partition_ids[partition_order].searchsorted(np.arange(self.parts + 1))
            )
        ):
            owned_ids = partition_order[start:stop]
            lengths = boundaries[owned_ids + 1] - boundaries[owned_ids]
            pair_indices = (boundaries[owned_ids + 1] - lengths.cumsum()).repeat(
                lengths
            ) + np.arange(lengths.sum())
            encoded = pa.array(
                np.append(owned_ids, block.keys[pair_indices] % num_words)
            ).dictionary_encode()
            referenced_ids = np.sort(encoded.dictionary)
            local_ids = referenced_ids.searchsorted(encoded.dictionary)[
                encoded.indices.to_numpy()
            ]
            keys = (
                local_ids[: len(owned_ids)].repeat(lengths) * len(referenced_ids)
                + local_ids[len(owned_ids) :]
            )
            payload = np.append(np.diff(keys, prepend=0), block.counts[pair_indices])
            yield pa.record_batch(
                {
                    "part": pa.array([partition_id], pa.int32()),
                    "all_meetings": [total_cooccurrences],
                    "words": [block.words[referenced_ids]],
                    "totals": [block.totals[referenced_ids]],
                    "size": [len(keys)],
                    "pairs": [pa.compress(payload.tobytes(), "zstd", asbytes=True)],
                }
            )


def _iter_text_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
    for texts in (batch["sentences"] for batch in batches):
        token_counts = _sum_by_index(
            get_parent_indices(texts),
            pc.list_value_length(pc.list_flatten(texts)).to_numpy(),
            len(texts),
        )
        yield from (
            texts[start:stop]
            for start, stop in pairwise(
                find_run_boundaries(token_counts.cumsum() // _TOKENS_PER_CHUNK)
            )
        )


def _find_first_occurrences(
    texts: pa.Array, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct words and the forward offsets from each word to its first and last context word.

    Words are ordered by the sentence in which they first occur, then by hash.
    """
    sentences = pc.list_flatten(texts)
    text_ids = get_parent_indices(texts)
    words, ids = np.unique(pc.list_flatten(sentences).to_numpy(), return_inverse=True)
    ids, sentence_ids = np.divmod(
        np.sort(ids * len(sentences) + get_parent_indices(sentences)), len(sentences)
    )
    first_indices = find_run_boundaries(ids * len(texts) + text_ids[sentence_ids])[:-1]
    sentence_ids, ids = np.divmod(
        np.sort(sentence_ids[first_indices] * len(words) + ids[first_indices]),
        len(words),
    )

    def get_offsets_to_next_group(group_ids: np.ndarray) -> np.ndarray:
        boundaries = find_run_boundaries(group_ids)
        return (
            boundaries[1:].repeat(np.diff(boundaries)) - np.arange(len(group_ids))
        ).astype(np.int32)

    return (
        words[ids],
        get_offsets_to_next_group(sentence_ids),
        np.minimum(get_offsets_to_next_group(text_ids[sentence_ids]) - 1, window_size),
    )


def _merge_counts(pieces: list[_CooccurrenceCounts]) -> _CooccurrenceCounts:
    words, ids = np.unique(
        np.concatenate([piece.words for piece in pieces]), return_inverse=True
    )
    keys = []
    for piece, merged_ids in zip(
        pieces, np.split(ids, np.cumsum([len(piece.words) for piece in pieces]))
    ):
        a, b = np.divmod(piece.keys, len(piece.words))
        keys.append(merged_ids[a] * len(words) + merged_ids[b])
    keys, key_indices = np.unique(np.concatenate(keys), return_inverse=True)
    totals = _sum_by_index(
        ids, np.concatenate([piece.totals for piece in pieces]), len(words)
    )
    return _CooccurrenceCounts(
        words,
        totals,
        keys,
        _sum_by_index(
            key_indices, np.concatenate([piece.counts for piece in pieces]), len(keys)
        ),
    )


def _sum_by_index(places: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    return np.bincount(places, values, size).astype(np.int64)
