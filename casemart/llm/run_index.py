"""Run-length index (r-index) over one shard of passages (Gagie, Navarro and Prezza, 2020)."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from casemart.llm.arrays import run_start_mask, runs

# Sentinel symbols sort before the 256 byte values. 0 is reserved for padding the end of the text.
_END, _SEPARATOR, _FIRST_BYTE = 1, 2, 3
_SYMBOL_BITS = 9

_MAX_COMPARISON_WIDTH = 1024


class RunLengthIndex:
    """Run-length encoded Burrows-Wheeler transform (BWT) of the passages in ``data``, delimited by ``offsets``.

    The indexed text is the passages, each followed by a separator. Each run stores its symbol, its length, and the text
    positions of its first and last suffix. The suffix array is discarded, so more repetitive passages need less memory
    and fewer comparisons.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        separated = np.insert(
            data.astype(np.uint16) + _FIRST_BYTE, offsets[1:], _SEPARATOR
        )
        self.text = np.append(separated, np.uint16(_END))
        self.borders = offsets
        suffixes = suffix_array(self.text)
        bwt = self.text[suffixes - 1]
        run_starts, self.run_lengths = runs(bwt)
        self.run_symbols = bwt[run_starts]
        self.first_samples, self.last_samples = (
            suffixes[run_starts],
            suffixes[run_starts + self.run_lengths - 1],
        )

    def matching_statistics(self) -> np.ndarray:
        """Return the length of the longest repeated substring starting at each byte, capped at the passage end.

        The longest match is with an adjacent suffix in sorted order. Within a run, adjacent suffixes are preceded by
        the same symbol, so their match length is the previous position's minus one. Only the samples on either side
        of a run boundary need comparing; a running maximum then propagates each match until a longer one starts.
        """
        prev_suffixes = self.last_samples[:-1]
        next_suffixes = self.first_samples[1:]
        lcp = self._common_prefixes(prev_suffixes, next_suffixes)
        match_ends = np.zeros(len(self.text), np.int32)
        match_ends[prev_suffixes] = prev_suffixes + lcp
        match_ends[next_suffixes] = np.maximum(
            match_ends[next_suffixes], next_suffixes + lcp
        )
        lengths = (
            np.maximum.accumulate(match_ends)
            - np.arange(len(match_ends), dtype=np.int32)
        )[self.text >= _FIRST_BYTE]
        passage_ends = np.repeat(
            self.borders[1:].astype(np.int32), np.diff(self.borders)
        )
        return np.minimum(
            lengths, passage_ends - np.arange(len(lengths), dtype=np.int32)
        )

    def _common_prefixes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        padded = np.pad(self.text, (0, _MAX_COMPARISON_WIDTH))
        lcp = np.zeros(len(left), np.int32)
        active, width = np.arange(len(left)), 8
        while len(active):
            windows = sliding_window_view(padded, width)
            mismatches = (
                windows[left[active] + lcp[active]]
                != windows[right[active] + lcp[active]]
            )
            has_mismatch = mismatches.any(axis=1)
            lcp[active] += np.where(has_mismatch, mismatches.argmax(axis=1), width)
            active = active[~has_mismatch]
            width = min(2 * width, _MAX_COMPARISON_WIDTH)
        return lcp


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only ties. ``text`` must end with a unique symbol."""
    prefix_length = 63 // _SYMBOL_BITS
    padded = np.pad(text, (0, prefix_length))
    keys = np.zeros(len(text), np.int64)
    for shift in range(prefix_length):
        keys <<= _SYMBOL_BITS
        keys |= padded[shift : shift + len(text)]
    tied = suffixes = np.argsort(keys)
    keys = keys[suffixes]
    positions = np.arange(len(text), dtype=np.int32)
    ranks = np.empty(len(text), np.int32)

    while len(positions):
        is_run_start = run_start_mask(keys)
        ranks[tied] = np.maximum.accumulate(positions * is_run_start)
        still_tied = ~(is_run_start & np.append(is_run_start[1:], True))
        positions = positions[still_tied]
        tied = tied[still_tied]
        keys = ranks[tied].astype(np.int64) << 32 | ranks[tied + prefix_length]
        # The keys are already nearly sorted, which the stable sort exploits.
        order = np.argsort(keys, kind="stable")
        tied = tied[order]
        keys = keys[order]
        prefix_length = 2 * prefix_length
    suffixes[ranks] = np.arange(len(text))
    return suffixes
