"""Cluster embeddings into cells around centroids so a nearest neighbour search can skip most of them.

This is the inverted file (IVF) index of Jégou, Douze and Schmid (IEEE TPAMI, 2011), without product quantization.
Oversized cells are split into subcells. Centroids at both levels are fitted on all of their vectors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemart.batches import (
    find_best_match,
    find_top_k_matches,
    to_list_array,
    sum_over_batches,
    to_unit_vectors,
)
from casemart.runtime import create_local_df, materialize
from casemart.search.vectors import nearest_rows


@dataclass(frozen=True)
class ClusteringConfig:
    """Clustering parameters. They affect search cost and recall, but never the returned scores.

    A task holds one set of at most ``fan_out`` centroids, so the two levels give up to ``fan_out`` squared cells.
    ``passes`` is the number of k-means iterations. The exact neighbours of ``trial_searches`` sampled vectors are used
    to estimate how many cells a search must probe.
    """

    fan_out: int = 4_096
    crowded_rows: int = 10_000
    passes: int = 3
    trial_searches: int = 200

    def inner_cell(self, cell_col: str, subcell_index: Column) -> Column:
        """Return the globally unique cell id of a subcell."""
        return (F.col(cell_col) + 1) * self.fan_out + subcell_index

    def outer_cell(self, subcell_col: str) -> tuple[Column, Column]:
        """Decode a subcell id into its parent ``cell`` and its index within that cell (``part``)."""
        parent_cell = F.floor(F.col(subcell_col) / self.fan_out).cast("int") - 1
        return parent_cell.alias("cell"), (F.col(subcell_col) % self.fan_out).alias(
            "part"
        )

    def trials(self, vectors: DataFrame) -> dict[int, list[float]]:
        """Return a deterministic sample of embeddings to use as trial queries, keyed by ``row_id``."""
        hash_ordered = vectors.select("row_id", "embedding").orderBy(
            F.xxhash64("row_id").desc()
        )
        return dict(hash_ordered.limit(self.trial_searches).collect())


class Centroids:
    """Unit-length centroids fitted by spherical k-means. Vectors are assigned to the nearest by cosine similarity."""

    def __init__(self, centres: np.ndarray):
        self.centres = centres

    def __len__(self) -> int:
        return len(self.centres)

    def nearest(self, embedding_col: str, k: int) -> Column:
        """Return the ids of the ``k`` nearest cells for each vector in a column, with its own cell first."""

        @F.arrow_udf("array<int>")
        def find_nearest_cells(embeddings: pa.Array) -> pa.Array:
            return self.nearest_in_task(embeddings, k)

        return find_nearest_cells(embedding_col)

    def nearest_in_task(
        self, embeddings: pa.Array | pa.ChunkedArray, k: int
    ) -> pa.Array:
        """Like :meth:`nearest`, but for an in-memory Arrow array within a task."""
        if k == 1:
            return to_list_array(
                find_best_match(to_unit_vectors(embeddings), self.centres)[:, None]
            )
        return to_list_array(
            find_top_k_matches(
                to_unit_vectors(embeddings), self.centres, min(k, len(self))
            )[0]
        )

    def probes_for(
        self, query_vectors: np.ndarray, neighbour_vectors: np.ndarray, recall: float
    ) -> int:
        """Return the number of cells to probe to reach the target ``recall`` on the given query-neighbour pairs."""
        similarities = query_vectors @ self.centres.T
        neighbour_cell_similarity = np.take_along_axis(
            similarities,
            find_top_k_matches(neighbour_vectors, self.centres, 1)[0],
            axis=1,
        )
        return math.ceil(
            np.quantile(
                np.count_nonzero(similarities >= neighbour_cell_similarity, axis=1),
                recall,
            )
        )

    def add_members(self, sums: np.ndarray, batch: pa.RecordBatch) -> None:
        """Add each row's normalized embedding to its cell's entry in ``sums``, in place."""
        unit_vectors = to_unit_vectors(batch["embedding"])
        cell_ids = find_best_match(unit_vectors, self.centres)
        sums += np.column_stack(
            [
                np.bincount(cell_ids, component, len(self))
                for component in unit_vectors.T
            ]
        )


def fit_centroids(
    vectors: DataFrame, num_vectors: int, config: ClusteringConfig
) -> Centroids:
    """Fit centroids to a non-empty DataFrame of valid ``embedding`` values. Dense regions get more centroids."""
    # With this many cells, selecting a cell and scanning it cost about the same.
    num_cells = min(math.isqrt(num_vectors), config.fan_out)
    seeds = (
        vectors.orderBy(F.xxhash64("row_id"))
        .limit(num_cells)
        .select("embedding")
        .toArrow()
    )
    centroids = Centroids(np.unique(to_unit_vectors(seeds["embedding"]), axis=0))
    for _ in range(config.passes):
        sums = sum_over_batches(
            vectors.select("embedding"), centroids.centres.shape, centroids.add_members
        )
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = Centroids(
            np.divide(sums, norms, out=centroids.centres.copy(), where=norms > 0)
        )
    return centroids


def estimate_num_probes(
    centroids: Centroids,
    vectors: DataFrame,
    k: int,
    recall: float,
    config: ClusteringConfig,
) -> int:
    """Estimate how many cells a search must probe to reach the target ``recall`` on its ``k`` nearest neighbours.

    This depends on how clustered the vectors are, so it is measured: one exact scan finds the true neighbours
    of a sample of vectors, and the ranks of those neighbours' cells determine the probe count.
    """
    sample_queries = config.trials(vectors)
    searches = create_local_df(
        vectors.sparkSession,
        sample_queries.items(),
        "search_id bigint, embedding array<float>",
    )
    candidates = vectors.select(
        "row_id", "embedding", F.col("embedding").alias("found")
    )
    hits = nearest_rows(candidates, searches, {}, k + 1)
    pairs = hits.filter("row_id <> search_id").select("search_id", "found").toArrow()
    if not len(pairs):
        return 1
    query_vectors = pa.array(
        [sample_queries[search_id] for search_id in pairs["search_id"].to_pylist()]
    )
    return centroids.probes_for(
        to_unit_vectors(query_vectors), to_unit_vectors(pairs["found"]), recall
    )


def fit_subcell_centroids(
    cell_rows: DataFrame, cell_sizes: DataFrame, config: ClusteringConfig
) -> DataFrame:
    """Run k-means on all oversized cells at once and return ``cell_sizes`` with the subcell centroids as ``centres``.

    ``cell_sizes`` has each ``cell`` with its row count (``residents``) and number of processing ``blocks``.
    ``cell_rows`` holds those cells' rows with the same columns. A cell's centroids are replicated only to its own
    blocks, so this scales to millions of centroids in total.
    """
    num_subcells = F.least(F.floor(F.sqrt("residents")), F.lit(config.fan_out))
    seed_groups = cell_rows.groupBy(
        "cell", F.pmod(F.hash("row_id"), num_subcells).alias("part")
    )
    subcell_centroids = group_subcell_centroids(
        seed_groups.agg(F.min_by("embedding", "row_id").alias("centre")), cell_sizes
    )

    norm = F.sqrt(
        F.aggregate("embedding", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    )
    for _ in range(config.passes):
        assignments = find_nearest_subcells(
            cell_rows, subcell_centroids.withColumn("probes", F.lit(1))
        )
        with_norms = assignments.select(
            "cell", F.col("parts")[0].alias("part"), "embedding", norm.alias("length")
        )
        components = with_norms.select(
            "cell", "part", "length", F.posexplode("embedding")
        )
        sums = components.groupBy("cell", "part", "pos").agg(
            F.sum(F.col("col") / F.col("length")).alias("sum")
        )
        centroid = F.sort_array(F.collect_list(F.struct("pos", "sum")))["sum"].cast(
            "array<float>"
        )
        subcell_centroids = group_subcell_centroids(
            sums.groupBy("cell", "part").agg(centroid.alias("centre")), cell_sizes
        )
    return subcell_centroids


def with_subcell_probes(
    subcell_centroids: DataFrame,
    cell_rows: DataFrame,
    k: int,
    recall: float,
    config: ClusteringConfig,
) -> DataFrame:
    """Add the number of ``probes`` each split cell needs. It is measured on one block, so it tends to overestimate."""
    num_queries = config.trial_searches

    def estimate_cell_probes(block: pa.Table, centroid_table: pa.Table) -> pa.Table:
        centroids = _extract_centroids(centroid_table)
        num_probes = len(centroids)
        if len(block) > k:
            unit_vectors = to_unit_vectors(block.sort_by("row_id")["embedding"])
            neighbour_indices = find_top_k_matches(
                unit_vectors[:num_queries], unit_vectors, k + 1
            )[0]
            query_vectors = np.repeat(unit_vectors[:num_queries], k + 1, axis=0)
            num_probes = centroids.probes_for(
                query_vectors, unit_vectors[neighbour_indices.ravel()], recall
            )
        return centroid_table.append_column("probes", [[num_probes]])

    sampled_rows = cell_rows.filter(
        F.pmod(F.xxhash64("row_id"), F.col("residents")) < config.crowded_rows
    )
    cogrouped = sampled_rows.groupBy("cell").cogroup(subcell_centroids.groupBy("cell"))
    return materialize(
        cogrouped.applyInArrow(
            estimate_cell_probes, f"{subcell_centroids.schema.toDDL()}, probes bigint"
        )
    )


def find_nearest_subcells(rows: DataFrame, subcell_centroids: DataFrame) -> DataFrame:
    """Add a ``parts`` column with each row's nearest subcells within its ``cell``, up to that cell's ``probes``."""

    def assign_subcells(block: pa.Table, centroid_table: pa.Table) -> pa.Table:
        if not len(block):
            return pa.table({})
        subcells = _extract_centroids(centroid_table).nearest_in_task(
            block["embedding"], centroid_table["probes"][0].as_py()
        )
        return block.drop_columns("block").append_column("parts", subcells)

    salted_rows = rows.withColumn(
        "block", F.pmod(F.xxhash64("row_id"), F.col("blocks"))
    )
    replicated_centroids = subcell_centroids.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    cogrouped = salted_rows.groupBy("cell", "block").cogroup(
        replicated_centroids.groupBy("cell", "block")
    )
    return cogrouped.applyInArrow(
        assign_subcells, f"{rows.schema.toDDL()}, parts array<int>"
    )


def group_subcell_centroids(centroids: DataFrame, cell_sizes: DataFrame) -> DataFrame:
    """Collect each split cell's centroids into a ``centres`` array ordered by ``part`` and join to ``cell_sizes``."""
    sorted_centroids = F.sort_array(F.collect_list(F.struct("part", "centre")))[
        "centre"
    ]
    return materialize(
        cell_sizes.join(
            centroids.groupBy("cell").agg(sorted_centroids.alias("centres")), "cell"
        )
    )


def _extract_centroids(centroid_table: pa.Table) -> Centroids:
    return Centroids(to_unit_vectors(centroid_table["centres"][0].values))
