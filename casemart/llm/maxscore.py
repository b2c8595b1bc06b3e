"""Exact top-k search by inner product of sparse integer vectors, with MaxScore pruning (Turtle and Flood, 1995)."""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemart.llm.arrays import (
    lengths_to_offsets,
    flatten_lists,
    lengths_to_segment_ids,
    ranges,
    runs,
    sum_segments,
)
from casemart.llm.shards import (
    QUERIES_PER_BLOCK,
    all_finite,
    assign_hash_shards,
    to_hit_table,
    merge_hits,
    search_shards,
)

_MAX_SCORE = 2**63 - 1

# Number of rows scored in full to initialize a query's pruning threshold.
_FIRST_ROWS = 128


def quantize(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` with each ``embedding`` as ``terms`` (dimension indices) and ``weights`` (``floor(scale * x)``).

    Vectors that are null or contain a null or non-finite component are dropped. Weights are clamped to the 64-bit
    integer range.
    """
    return vectors.filter(all_finite(F.col("embedding"))).select(
        "vec_id",
        F.transform("embedding", lambda _, index: index).alias("terms"),
        F.transform(
            "embedding", lambda component: F.floor(component.cast("double") * scale)
        ).alias("weights"),
    )


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    shard_size: int = 16_384,
    block_size: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return the top ``k`` vectors per query by inner product: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` have a ``vec_id`` and ``queries`` a ``query_id``. Both have parallel arrays of distinct integer ``terms``
    and integer ``weights``, which may be negative; missing terms have weight 0. Each shard builds an inverted index
    and runs MaxScore on a block of queries, and the per-shard results are merged.

    A query's own id is excluded, and ties are broken by ascending id. Duplicate vectors and queries count once, and
    those with a null id or array are ignored. If there are fewer than ``k`` candidates, all are returned. Scores
    saturate at ``+/-(2**63 - 1)`` instead of overflowing.
    """

    def search(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        hits = []
        if len(shard) and len(query_block):
            postings = _Postings(shard.sort_by("vec_id"))
            for query in query_block.to_pylist():
                terms, weights = np.array(query["terms"], np.int64), np.array(
                    query["weights"], np.int64
                )
                hits += [
                    (query["query_id"], *hit)
                    for hit in postings.top(terms, weights, k, query["query_id"])
                ]
        return to_hit_table(hits, pa.int64())

    index, shard_count = assign_hash_shards(
        _filter_valid_vectors(vectors, "vec_id"), "vec_id", shard_size, "shard"
    )
    hits = search_shards(
        index.distinct(),
        shard_count,
        _filter_valid_vectors(queries, "query_id"),
        search,
        "bigint",
        block_size,
    )
    return merge_hits(hits, F.desc("score"), k)


def _filter_valid_vectors(vectors: DataFrame, id_col: str) -> DataFrame:
    return vectors.select(
        F.col(id_col).cast("bigint"), "terms", F.col("weights").cast("array<bigint>")
    ).dropna()


class _Postings:
    """Inverted index over one shard sorted by id, with a posting list and min/max weight for each term."""

    def __init__(self, shard: pa.Table):
        self.ids = shard["vec_id"].to_numpy()
        self.terms, self.lengths = flatten_lists(shard["terms"])
        self.weights, _ = flatten_lists(shard["weights"])
        self.starts = lengths_to_offsets(self.lengths)[:-1]
        self.heaviest = np.abs(self.weights, dtype=float).max(initial=0)

        order = np.argsort(self.terms, kind="stable")
        order = order[self.weights[order] != 0]
        terms = self.terms[order]
        rows = lengths_to_segment_ids(self.lengths)[order]
        weights = self.weights[order]
        self.lists, self.ranges = {}, {}
        for start, length in zip(*runs(terms), strict=True):
            term = int(terms[start])
            posting_weights = weights[start : start + length]
            self.lists[term] = rows[start : start + length], posting_weights
            self.ranges[term] = int(posting_weights.min()), int(posting_weights.max())

    def top(
        self, terms: np.ndarray, weights: np.ndarray, k: int, exclude_id: int
    ) -> list[tuple[int, int]]:
        """Return the ids and scores of the top ``k`` rows."""
        rows = np.flatnonzero(self.ids != exclude_id)
        if not (k := min(k, len(rows))):
            return []
        if self.heaviest * np.abs(weights, dtype=float).sum() < _MAX_SCORE / 2:
            rows, scores = self._contenders(rows, terms, weights, k)
        else:
            scores = self._wide_scores(terms, weights)[rows]
        top_indices = np.argsort(-scores, kind="stable")[:k]
        return list(
            zip(
                self.ids[rows[top_indices]].tolist(),
                scores[top_indices].tolist(),
                strict=True,
            )
        )

    def _contenders(
        self, rows: np.ndarray, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Prune ``rows`` with MaxScore and return the remaining top-``k`` candidates and their scores."""
        threshold = self._kth_score(rows[: max(k, _FIRST_ROWS)], terms, weights, k)

        # A term's upper bound is its maximum contribution to a score. Terms whose cumulative bound is below the
        # threshold are non-essential: a row containing only those terms cannot reach the top k.
        term_bounds = sorted(
            (max(0, *(weight * extreme for extreme in self.ranges[term])), term, weight)
            for term, weight in zip(terms.tolist(), weights.tolist(), strict=True)
            if weight and term in self.lists
        )
        cumulative_bounds = list(accumulate(bound for bound, _, _ in term_bounds))
        num_nonessential = sum(
            upper_bound < threshold for upper_bound in cumulative_bounds
        )

        scores = np.zeros(len(self.ids), np.int64)
        for _, term, weight in term_bounds[num_nonessential:]:
            posting_rows, posting_weights = self.lists[term]
            np.add.at(scores, posting_rows, weight * posting_weights)
        scores = scores[rows]
        threshold = max(
            threshold,
            self._kth_score(rows[np.argpartition(scores, -k)[-k:]], terms, weights, k),
        )

        for i in reversed(range(num_nonessential)):
            is_competitive = scores >= threshold - cumulative_bounds[i]
            rows = rows[is_competitive]
            scores = scores[is_competitive]
            _, term, weight = term_bounds[i]
            scores += weight * _lookup_sorted(*self.lists[term], rows)

        is_competitive = scores >= threshold
        return rows[is_competitive], scores[is_competitive]

    def _wide_scores(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Score every row with arbitrary-precision integers, for queries whose sums could overflow 64 bits."""
        scores = np.zeros(len(self.ids), object)
        for term, weight in zip(terms.tolist(), weights.tolist(), strict=True):
            if term in self.lists:
                posting_rows, posting_weights = self.lists[term]
                scores[posting_rows] += weight * posting_weights.astype(object)
        return scores.clip(-_MAX_SCORE, _MAX_SCORE).astype(np.int64)

    def _kth_score(
        self, rows: np.ndarray, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> int:
        """Return the ``k``-th highest exact score among a few ``rows``, a lower bound on the final top-``k`` scores."""
        if not len(terms):
            return 0
        order = np.argsort(terms)
        entries = ranges(self.starts[rows], self.lengths[rows])
        products = self.weights[entries] * _lookup_sorted(
            terms[order], weights[order], self.terms[entries]
        )
        return int(
            np.sort(sum_segments(products, lengths_to_offsets(self.lengths[rows])))[-k]
        )


def _lookup_sorted(
    keys: np.ndarray, values: np.ndarray, lookup_keys: np.ndarray
) -> np.ndarray:
    """Return the value for each of ``lookup_keys``, or 0 if missing. ``keys`` must be sorted in ascending order."""
    indices = np.minimum(np.searchsorted(keys, lookup_keys), len(keys) - 1)
    return np.where(keys[indices] == lookup_keys, values[indices], 0)
