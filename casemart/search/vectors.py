"""Exact cosine similarity search over embeddings, alone or fused with keyword search."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from casemart.batches import list_contains, to_unit_vectors
from casemart.functions.vectors import is_valid_vector
from casemart.operators.lookup import lookup_join
from casemart.operators.ordering import SCORE_DECIMALS
from casemart.runtime import collect_at_most, create_local_df, materialize, union_all
from casemart.search.batch import SearchBatch
from casemart.search.ranking import RRF_DEPTH, top_hits, fuse_rankings

# Up to this many searches are shipped in the closure of the tasks that scan the rows. Larger sets are shuffled and
# cogrouped with blocks of about TILE_ROWS rows.
MAX_INLINE_SEARCHES = 2_000
TILE_ROWS = 10_000

# An extra predicate on top of a search's filters: takes a batch of rows and the search's columns, returns a row mask.
CandidateFilter = Callable[[pa.RecordBatch, dict], np.ndarray | bool]


def nearest_rows(
    vectors: DataFrame,
    searches: DataFrame,
    filters: Mapping[str, str],
    limit: int = 10,
    candidate_filter: CandidateFilter | None = None,
) -> DataFrame:
    """Return each search's ``limit`` most similar candidates, with ``hit_rank``; see :func:`compute_similarities`."""
    return top_hits(
        compute_similarities(vectors, searches, filters, limit, candidate_filter),
        "cosine_similarity",
        limit,
    )


def compute_similarities(
    vectors: DataFrame,
    searches: DataFrame,
    filters: Mapping[str, str],
    top_k: int | None = None,
    candidate_filter: CandidateFilter | None = None,
    key: Sequence[str] = ("search_id",),
) -> DataFrame:
    """Compute the ``cosine_similarity`` of each search to each row that passes its ``filters``, as in ``SearchBatch``.

    Both sides need a valid ``embedding``. Vectors stay on the executors and are multiplied batch by batch with the
    query matrix. If ``top_k`` is set, tasks emit only that many best rows per search and batch, with ties going to the
    lower ``row_id``. The result has the other columns of ``vectors`` and the ``key`` columns of ``searches``.
    """
    passthrough = vectors.drop("embedding")
    passthrough_cols = passthrough.columns
    schema = f"{passthrough.schema.toDDL()}, {searches.select(*key).schema.toDDL()}, cosine_similarity double"

    def score_batch(batch: pa.RecordBatch, search_rows: list[dict]) -> pa.RecordBatch:
        @cache
        def get_filter_mask(attribute: str, value: str | None) -> np.ndarray | bool:
            return value is None or np.asarray(
                pc.equal(batch[attribute], value).fill_null(False)
            )

        queries = to_unit_vectors(
            pa.array([search["embedding"] for search in search_rows])
        )
        hit_indices, scores = [], []
        for search, cosines in zip(
            search_rows, queries @ to_unit_vectors(batch["embedding"]).T, strict=True
        ):
            mask = np.full(
                len(batch), candidate_filter is None or candidate_filter(batch, search)
            )
            for attribute, column in filters.items():
                mask &= get_filter_mask(attribute, search[column])
            indices = np.flatnonzero(mask)
            if top_k is not None and len(indices) > top_k:
                indices = indices[
                    _top_k_indices(
                        cosines[indices], batch["row_id"].to_numpy()[indices], top_k
                    )
                ]
            hit_indices.append(indices)
            scores.append(cosines[indices].clip(-1, 1))
        hits = batch.select(passthrough_cols).take(np.concatenate(hit_indices))
        for column in key:
            hits = hits.append_column(
                column,
                np.repeat(
                    [search[column] for search in search_rows], [*map(len, hit_indices)]
                ),
            )
        return hits.append_column("cosine_similarity", np.concatenate(scores))

    collected_searches = collect_at_most(searches, MAX_INLINE_SEARCHES)
    if collected_searches is None:
        return _compare_in_tiles(vectors, searches, score_batch, schema)
    if not collected_searches:
        return create_local_df(vectors.sparkSession, [], schema)
    inline_searches = [search.asDict() for search in collected_searches]
    return vectors.mapInArrow(
        lambda batches: (
            score_batch(batch, inline_searches) for batch in batches if len(batch)
        ),
        schema,
    )


def fused_hits(
    keyword_matches: DataFrame, vectors: DataFrame, batch: SearchBatch, limit: int = 10
) -> DataFrame:
    """Run a hybrid search by rank fusion of each search's BM25 hits and its nearest ``vectors``.

    A row can match on its vector alone, unless the search requires all of its terms, in which case only keyword
    matches are candidates. A search without a valid embedding is ranked by keywords only.
    """

    def has_required_terms(rows: pa.RecordBatch, search: dict) -> np.ndarray | bool:
        return not search["needs_all"] or list_contains(
            rows["matched"], search["search_id"]
        )

    depth = max(RRF_DEPTH, limit)
    matches = materialize(keyword_matches.select("search_id", "row_id", "text_match"))
    all_term_matches = lookup_join(
        matches, batch.searches.filter("needs_all").select("search_id"), ["search_id"]
    )
    rows = vectors.join(
        all_term_matches.groupBy("row_id").agg(
            F.collect_list("search_id").alias("matched")
        ),
        "row_id",
        "left",
    )
    rankings = [
        top_hits(matches, "text_match", depth),
        nearest_rows(
            rows,
            batch.searches.filter(is_valid_vector("embedding")),
            batch.filters,
            depth,
            has_required_terms,
        ),
    ]
    return fuse_rankings(
        union_all(
            ranking.select("search_id", "row_id", "hit_rank") for ranking in rankings
        ),
        limit,
    )


def _compare_in_tiles(
    vectors: DataFrame, searches: DataFrame, score_batch: Callable, schema: str
) -> DataFrame:
    """Hash both sides into blocks of bounded size, and score each pair of blocks with a cogroup."""
    num_row_blocks = 1 + vectors.count() // TILE_ROWS
    num_search_blocks = 1 + searches.count() // MAX_INLINE_SEARCHES

    def group_by_tile(
        df: DataFrame,
        block_col: str,
        num_blocks: int,
        other_col: str,
        num_other_blocks: int,
    ) -> GroupedData:
        bucketed = df.withColumn(
            block_col, F.pmod(F.xxhash64(*df.columns), num_blocks).cast("int")
        )
        replicated = bucketed.withColumn(
            other_col, F.explode(F.sequence(F.lit(0), F.lit(num_other_blocks - 1)))
        )
        return replicated.groupBy("row_block", "search_block")

    def score_tile(tile_rows: pa.Table, tile_searches: pa.Table) -> pa.Table:
        if not (len(tile_rows) and len(tile_searches)):
            return pa.table({})
        (batch,) = tile_rows.combine_chunks().to_batches()
        return pa.table(score_batch(batch, tile_searches.to_pylist()))

    grouped_rows = group_by_tile(
        vectors, "row_block", num_row_blocks, "search_block", num_search_blocks
    )
    grouped_searches = group_by_tile(
        searches, "search_block", num_search_blocks, "row_block", num_row_blocks
    )
    return grouped_rows.cogroup(grouped_searches).applyInArrow(score_tile, schema)


def _top_k_indices(scores: np.ndarray, row_ids: np.ndarray, count: int) -> np.ndarray:
    rounded = scores.round(SCORE_DECIMALS)
    candidates = np.flatnonzero(rounded >= np.partition(rounded, -count)[-count])
    return candidates[np.lexsort((row_ids[candidates], -rounded[candidates]))[:count]]
