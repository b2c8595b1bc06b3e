"""Approximate k-nearest-neighbour self-join that avoids comparing all pairs.

Each row is assigned to its nearest cell as a candidate (``resides``) and probes its few nearest cells as a query
(``visits``), where it is compared with their candidates. Oversized cells are split into subcells. Any that remain
oversized are split into tiles, which bounds the work per task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemart.batches import find_top_k_matches, to_unit_vectors
from casemart.functions.hashing import DIGEST_COLUMNS, digest
from casemart.operators.lookup import lookup_join
from casemart.operators.ordering import top_per_group
from casemart.runtime import materialize, run_concurrently
from casemart.search.cells import (
    ClusteringConfig,
    fit_centroids,
    fit_subcell_centroids,
    find_nearest_subcells,
    estimate_num_probes,
    with_subcell_probes,
)

# Target recall for a query's neighbours within a cell after that cell is split into subcells.
SUBCELL_RECALL = 0.97

_VECTOR_COLUMNS = ["row_id", "label", "embedding"]


def nearest_neighbours(
    vectors: DataFrame,
    label: str,
    k: int = 5,
    recall: float = 0.92,
    plan: ClusteringConfig = ClusteringConfig(),
) -> DataFrame:
    """Return up to ``k`` neighbours per ``row_id`` with a valid ``embedding``, by descending exact cosine similarity.

    ``recall`` is the approximate fraction of results that are true nearest neighbours. ``same_label`` indicates whether
    both rows have the same value in the column ``label``. Among rows with identical vectors, only the first ``k + 1``
    are searched. The remaining duplicates take their neighbours from those rows, since no other row can be closer.
    """
    rows = materialize(
        vectors.select(
            "row_id", F.col(label).alias("label"), "embedding", *digest("embedding")
        )
    )
    representatives = materialize(
        top_per_group(rows, DIGEST_COLUMNS, ["row_id"], k + 1, "copy_no")
    )
    search_results, duplicate_results = run_concurrently(
        rows.sparkSession,
        lambda: _search_cells(
            representatives.select(*_VECTOR_COLUMNS), k, recall, plan
        ),
        lambda: _duplicate_neighbours(rows, representatives, k),
    )
    return duplicate_results.unionByName(search_results)


def _search_cells(
    rows: DataFrame, k: int, recall: float, plan: ClusteringConfig
) -> DataFrame:
    nearest_cells = F.array(F.lit(0))
    if num_rows := rows.count():
        centroids = fit_centroids(rows, num_rows, plan)
        nearest_cells = centroids.nearest(
            "embedding", estimate_num_probes(centroids, rows, k, recall, plan)
        )
    assigned = materialize(rows.withColumn("cells", nearest_cells))
    probes = assigned.select(*_VECTOR_COLUMNS, F.posexplode("cells")).selectExpr(
        *_VECTOR_COLUMNS, "col AS cell", "pos = 0 AS at_home"
    )

    sizes = _cell_sizes(probes, plan)
    if not sizes.filter("resident_blocks > 1").isEmpty():
        probes = _split_oversized_cells(probes, sizes, k, plan)
        sizes = _cell_sizes(probes, plan)

    def search_tile(tile: pa.Table) -> pa.Table:
        return _top_k_pairs(
            tile.filter(tile["visits"]), tile.filter(tile["resides"]), k
        )

    tiles = _replicate_to_tiles(lookup_join(probes, sizes, ["cell"])).groupBy(
        "cell", "visitor_block", "resident_block"
    )
    schema = "row_id bigint, similar_row_id bigint, cosine_similarity double, same_label boolean"
    pairs = tiles.applyInArrow(search_tile, schema)
    return top_per_group(
        pairs,
        ["row_id"],
        [F.desc("cosine_similarity"), "similar_row_id"],
        k,
        "similar_rank",
    )


def _cell_sizes(probes: DataFrame, plan: ClusteringConfig) -> DataFrame:
    num_candidates = F.count_if("at_home")
    sizes = probes.groupBy("cell").agg(
        num_candidates.alias("residents"),
        F.ceil(num_candidates / plan.crowded_rows).alias("resident_blocks"),
        F.ceil(F.count("*") / plan.crowded_rows).alias("visitor_blocks"),
    )
    return materialize(sizes.filter("residents > 0"))


def _split_oversized_cells(
    probes: DataFrame, sizes: DataFrame, k: int, plan: ClusteringConfig
) -> DataFrame:
    """Fit subcell centroids for each oversized cell and replace its probes with probes of the nearest subcells."""
    oversized_cells = sizes.filter("resident_blocks > 1").selectExpr(
        "cell", "residents", "visitor_blocks AS blocks"
    )
    probes_with_sizes = lookup_join(probes, oversized_cells, ["cell"], "left")
    probes_to_split = materialize(probes_with_sizes.filter("blocks IS NOT NULL"))
    candidates = probes_to_split.filter("at_home")
    subcell_centroids = fit_subcell_centroids(candidates, oversized_cells, plan)
    subcell_centroids = with_subcell_probes(
        subcell_centroids, candidates, k, SUBCELL_RECALL, plan
    )

    nearest_subcells = materialize(
        find_nearest_subcells(probes_to_split, subcell_centroids)
    ).select(*probes.columns, F.posexplode("parts"))
    is_candidate = F.col("at_home") & (F.col("pos") == 0)
    subcell_probes = nearest_subcells.withColumns(
        {"cell": plan.inner_cell("cell", F.col("col")), "at_home": is_candidate}
    )
    return subcell_probes.select(*probes.columns).union(
        probes_with_sizes.filter("blocks IS NULL").select(*probes.columns)
    )


def _replicate_to_tiles(probes_with_sizes: DataFrame) -> DataFrame:
    """Replicate each query across one row of its cell's tile grid, and each candidate down one column as well."""

    def make_tile(query_block: Column, candidate_block: Column) -> Column:
        return F.struct(
            query_block.alias("visitor_block"), candidate_block.alias("resident_block")
        )

    grid_row = _hash_block_id("visitor_blocks")
    grid_column = _hash_block_id("resident_blocks")
    is_candidate = F.col("at_home")
    row_tiles = F.transform(
        _all("resident_blocks"), lambda block: make_tile(grid_row, block)
    )
    column_tiles = F.transform(
        _all("visitor_blocks"), lambda block: make_tile(block, grid_column)
    )
    replicated = probes_with_sizes.select(
        "*",
        F.inline(
            F.when(is_candidate, F.array_union(row_tiles, column_tiles)).otherwise(
                row_tiles
            )
        ),
    )
    return replicated.select(
        *_VECTOR_COLUMNS,
        "cell",
        "visitor_block",
        "resident_block",
        (F.col("visitor_block") == grid_row).alias("visits"),
        (is_candidate & (F.col("resident_block") == grid_column)).alias("resides"),
    )


def _hash_block_id(num_blocks_col: str) -> Column:
    return F.pmod(F.xxhash64("row_id"), F.col(num_blocks_col))


def _all(num_blocks_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(num_blocks_col) - 1)


def _top_k_pairs(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    if not (len(queries) and len(candidates)):
        return pa.table({})
    # Fetch one extra match, since a query may match itself.
    num_matches = min(k + 1, len(candidates))
    match_indices, similarities = find_top_k_matches(
        to_unit_vectors(queries["embedding"]),
        to_unit_vectors(candidates["embedding"]),
        num_matches,
    )
    left = queries.select(["row_id", "label"]).take(
        np.repeat(np.arange(len(queries)), num_matches)
    )
    right = candidates.select(["row_id", "label"]).take(match_indices.ravel())
    pairs = {
        "row_id": left["row_id"],
        "similar_row_id": right["row_id"],
        "cosine_similarity": similarities.ravel().clip(-1, 1),
        "same_label": pc.equal(left["label"], right["label"]),
    }
    return pa.table(pairs).filter(pc.not_equal(left["row_id"], right["row_id"]))


def _duplicate_neighbours(
    rows: DataFrame, representatives: DataFrame, k: int
) -> DataFrame:
    cutoffs = representatives.filter(F.col("copy_no") == k + 1).selectExpr(
        *DIGEST_COLUMNS, "row_id AS last_kept"
    )
    neighbours = representatives.filter(F.col("copy_no") <= k).selectExpr(
        *DIGEST_COLUMNS,
        "copy_no AS similar_rank",
        "row_id AS similar_row_id",
        "label AS similar_label",
    )
    duplicate_pairs = lookup_join(
        rows.drop("embedding"),
        materialize(neighbours.join(cutoffs, DIGEST_COLUMNS)),
        DIGEST_COLUMNS,
    ).filter("row_id > last_kept")
    return duplicate_pairs.selectExpr(
        "row_id",
        "similar_rank",
        "similar_row_id",
        "1D AS cosine_similarity",
        "label = similar_label AS same_label",
    )
