"""Word shingle sets as 64-bit hashes, their PartEnum signatures, and exact Jaccard verification within a block."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa

from casemart.llm.arrays import (
    lengths_to_offsets,
    run_start_mask,
    flatten_bytes,
    lengths_to_segment_ids,
    ranges,
    runs,
    mix64,
    sum_segments,
)

_LOWER_CASE = bytes(range(256)).lower()
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

# Each partition of the feature domain has three cells, and each pair of cells forms a signature. Two sets therefore
# share a signature in any partition where they differ by at most one feature.
_CELLS = 3
_SUBSETS = list(combinations(range(_CELLS), _CELLS - 1))

# Multiplier on the partition count needed to guarantee one shared signature. The extra partitions let a set drop its
# most frequent signatures, which come from boilerplate.
_SURPLUS = 1.4


@dataclass(frozen=True)
class Similarity:
    """Two texts are similar if the Jaccard similarity of their ``words``-word shingles is at least ``percent``."""

    words: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the similarity must be from 1 to 100 percent."
            )

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct shingles of each text in a binary column, concatenated, and the count per text."""
        word_hashes, counts = _hash_words(texts)
        # Zero-pad each text so that one with too few words still produces a single shingle.
        starts = lengths_to_offsets(counts + self.words)
        padded = np.zeros(starts[-1] + self.words, np.uint64)
        padded[ranges(starts[:-1], counts)] = word_hashes
        shingles = padded[: starts[-1]].copy()
        for shift in range(1, self.words):
            shingles *= _GOLDEN_RATIO_64
            shingles += padded[shift : shift + len(shingles)]

        counts = np.maximum(counts - self.words + 1, counts > 0)
        shingles = mix64(shingles[ranges(starts[:-1], counts)])
        offsets = lengths_to_offsets(counts)
        for start, stop in zip(offsets.tolist(), offsets[1:].tolist()):
            shingles[start:stop].sort()
        is_first = run_start_mask(shingles)
        is_first[offsets[:-1][counts > 0]] = True
        return shingles[is_first], sum_segments(is_first, offsets)

    def signature_count(self, band: int) -> int:
        """Return the number of signatures per set in ``band``, which covers set sizes of that bit length."""
        return len(_SUBSETS) * self._parts(band)

    def signatures(self, shingles: np.ndarray, sizes: np.ndarray) -> Iterator[tuple]:
        """Generate PartEnum signatures (Arasu, Ganti and Kaushik, 2006). A pair matches in the larger set's band.

        For each band, yields its number, each signature's set index, the signatures, and each set's droppable count.
        Similar sets still share a signature if each drops that many from the end of any common ordering.
        """
        max_match_size = sizes * 100 // self.percent
        first_band = np.frexp(sizes)[1]
        last_band = np.frexp(max_match_size)[1]
        starts = lengths_to_offsets(sizes)[:-1]
        for band in range(1, last_band.max(initial=0) + 1):
            if not len(
                set_ids := np.flatnonzero((first_band <= band) & (band <= last_band))
            ):
                continue
            partition_count = self._parts(band)
            features = shingles[ranges(starts[set_ids], sizes[set_ids])]
            row_ids = lengths_to_segment_ids(sizes[set_ids])
            cells = np.zeros((len(set_ids), partition_count, _CELLS), np.uint64)
            cell_ids = (
                (features >> 32) * np.uint64(partition_count * _CELLS) >> 32
            ).view(np.int64)
            np.add.at(
                cells.reshape(-1),
                row_ids * (partition_count * _CELLS) + cell_ids,
                features,
            )
            sums = np.hstack(
                [sum(cells[:, :, i] for i in subset) for subset in _SUBSETS]
            )
            signature_rows, slots = np.nonzero(sums)
            signatures = mix64(
                sums[signature_rows, slots]
                + (slots.view(np.uint64) + np.uint64(band << 40)) * _GOLDEN_RATIO_64
            )

            # The first difference in a partition changes two of its signatures; the second can change the third.
            max_distance = self._max_distance(
                sizes + np.minimum(max_match_size, 2**band - 1)
            )
            droppable_counts = (
                np.bincount(set_ids[signature_rows], minlength=len(sizes))
                - max_distance
                - np.minimum(max_distance, partition_count)
                - 1
            )
            # Empty cells emit no signature, as unrelated sets share them. If two similar sets share nothing else,
            # both have too few signatures, so such sets also emit their raw features as a fallback.
            needs_fallback = droppable_counts[set_ids[row_ids]] < 0
            signature_rows = np.append(signature_rows, row_ids[needs_fallback])
            signatures = np.append(signatures, features[needs_fallback])
            order = (
                np.argsort(signature_rows, kind="stable")
                if needs_fallback.any()
                else slice(None)
            )
            yield band, set_ids[signature_rows[order]], signatures[order], np.maximum(
                droppable_counts, 0
            )

    def links(self, texts: pa.Array, labels: np.ndarray) -> list[tuple[int, int]]:
        """Return the edges of a spanning forest connecting ``labels`` that have similar ``texts``.

        Already connected texts are skipped, so a cluster of near-duplicates costs about one comparison per text.
        """
        shingles, sizes = self.sets(texts)
        row_ids = lengths_to_segment_ids(sizes)
        order = np.argsort(shingles)
        run_starts, run_lengths = runs(shingles[order])
        shingle_labels = labels[row_ids[order]]
        is_shared = np.minimum.reduceat(
            shingle_labels, run_starts
        ) != np.maximum.reduceat(shingle_labels, run_starts)
        feature_ids = np.empty(len(shingles), np.int64)
        feature_ids[order] = np.repeat(
            np.where(is_shared, np.arange(len(run_starts)), -1), run_lengths
        )
        # Only shingles that occur under multiple labels can overlap, so their count is an upper bound on the overlap.
        features = feature_ids[feature_ids >= 0]
        shared_counts = np.bincount(row_ids[feature_ids >= 0], minlength=len(sizes))
        offsets = lengths_to_offsets(shared_counts)

        labels, edges, feature_mask = labels.copy(), [], np.zeros(len(run_starts), bool)
        candidates = np.flatnonzero(100 * shared_counts >= self.percent * sizes)
        for i, row in enumerate(candidates[:-1]):
            others = candidates[i + 1 :]
            others = others[labels[others] != labels[row]]
            others = others[
                self._enough(
                    np.minimum(shared_counts[row], shared_counts[others]),
                    sizes[row] + sizes[others],
                )
            ]
            if len(others):
                row_features = features[offsets[row] : offsets[row + 1]]
                feature_mask[row_features] = True
                in_intersection = feature_mask[
                    features[ranges(offsets[others], shared_counts[others])]
                ]
                feature_mask[row_features] = False
                overlaps = sum_segments(
                    in_intersection, lengths_to_offsets(shared_counts[others])
                )
                matched_labels = list(
                    set(
                        labels[
                            others[self._enough(overlaps, sizes[row] + sizes[others])]
                        ].tolist()
                    )
                )
                edges += [(int(labels[row]), label) for label in matched_labels]
                labels[np.isin(labels, matched_labels)] = labels[row]
        return edges

    def _enough(self, overlap: np.ndarray, total_size: np.ndarray) -> np.ndarray:
        return 100 * overlap >= self.percent * (total_size - overlap)

    def _max_distance(self, total_size: np.ndarray | int) -> np.ndarray | int:
        """Return the maximum Hamming distance (symmetric difference size) between two similar sets."""
        return total_size * (100 - self.percent) // (100 + self.percent)

    def _parts(self, band: int) -> int:
        return math.ceil(_SURPLUS * (self._max_distance(2 * (2**band - 1)) + 1) / 2)


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and lowercase A-Z. Return the word hashes and each text's word count."""
    data, offsets = flatten_bytes(texts)
    in_word = np.pad((data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09), 1)
    continues_word = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word[1:] & ~continues_word)
    lengths = np.flatnonzero(in_word[:-1] & ~continues_word) - starts

    # Read each word in 8-byte chunks and hash each chunk with its distance from the end of the word.
    lowercased = data.tobytes().translate(_LOWER_CASE) + bytes(8)
    uint64_view = np.ndarray(len(data), "<u8", lowercased, strides=(1,))
    chunk_counts = (lengths + 7) // 8
    chunk_offsets = 8 * ranges(0, chunk_counts)
    remaining_bytes = (np.repeat(lengths, chunk_counts) - chunk_offsets).view(np.uint64)
    values = uint64_view[np.repeat(starts, chunk_counts) + chunk_offsets] << (
        64 - 8 * np.minimum(remaining_bytes, 8)
    )
    hashes = np.add.reduceat(
        mix64(mix64(values) + remaining_bytes * _GOLDEN_RATIO_64),
        lengths_to_offsets(chunk_counts)[:-1],
    )
    return hashes, np.diff(np.searchsorted(starts, offsets))
