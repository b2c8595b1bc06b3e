"""A stored approximate nearest neighbour index that scans only a small fraction of the vectors per search."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casemart.batches import to_unit_vectors
from casemart.functions.membership import is_in
from casemart.model import string_columns_ddl
from casemart.operators.lookup import lookup_join
from casemart.runtime import (
    checkpoint,
    create_local_df,
    materialize,
    scratch_scope,
    union_all,
)
from casemart.search.cells import (
    ClusteringConfig,
    Centroids,
    fit_centroids,
    fit_subcell_centroids,
    group_subcell_centroids,
    find_nearest_subcells,
)
from casemart.search.postings import DOCUMENT_KEY
from casemart.search.segments import FILTER_ATTRIBUTES, SegmentedIndex
from casemart.search.vectors import compute_similarities, nearest_rows
from casemart.sources.tables import Table

# The index is tuned to reach this recall@10, using its own vectors as queries. Searches then scan SAFETY_FACTOR
# times as many rows, because a query may lie where the indexed vectors are sparse.
TUNING_RECALL = 0.98
TUNING_TOP_K = 10
SAFETY_FACTOR = 2

# Each cell is salted into this many buckets on write, which Spark splits further if they are large. Duplicate vectors
# compress so well that byte size alone would not reveal a skewed cell.
PIECES_PER_CELL = 16

# The centroids are refitted once later segments have put this fraction of all rows over their cells' capacity.
# The index must grow by that much between refits, so their total cost is only a few times that of the last one.
MAX_OVERFLOW = 0.2


class VectorIndex(SegmentedIndex):
    """An inverted file (IVF) index: vectors stored by cell, with row counts per cell and attribute combination.

    Input rows need ``row_id``, the attributes and a valid ``embedding``. Centroids are fitted on the first non-empty
    segment. Later segments are assigned to the same cells, so appending one does not read or rewrite stored vectors
    until the cells overflow and trigger a :meth:`refit`.

    A search probes its nearest cells until they contain enough rows that pass its filters. A selective filter thus
    probes more cells instead of returning fewer hits, and one with few candidates gives exact results.
    """

    # Names and types of extra columns stored with each vector. They are not read when computing similarities.
    _extra_columns: Mapping[str, str] = {}

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        attributes: Sequence[str] = FILTER_ATTRIBUTES,
        plan: ClusteringConfig = ClusteringConfig(),
    ):
        super().__init__(spark, path, attributes=attributes)
        self.plan = plan

    def add(self, rows: DataFrame, segment: int) -> None:
        """Append a segment, and refit the centroids if the overflow exceeds ``MAX_OVERFLOW``."""
        super().add(rows, segment)
        if self.overflow() > MAX_OVERFLOW:
            self.refit()

    def overflow(self) -> float:
        """Return the fraction of all rows that were added since the last fit and exceed their cell's capacity."""
        folder = self._builds.current()
        if not (
            last_fit := self._centres(folder).read().select("fitted_through").first()
        ):
            return 0.0
        rows_at_fit = F.when(
            F.col("segment") <= last_fit.fitted_through, F.col("num_rows")
        )
        cells = (
            self.census()
            .groupBy("cell")
            .agg(F.sum("num_rows").alias("now"), F.sum(rows_at_fit).alias("at_fit"))
        )
        excess = F.greatest(
            F.col("now") - F.greatest("at_fit", F.lit(self.plan.crowded_rows)), F.lit(0)
        )
        return cells.agg(F.sum(excess) / F.sum("now")).first()[0] or 0.0

    def refit(self) -> None:
        """Refit the centroids on all stored vectors. The old build serves searches until the new one is complete."""
        old_folder = self._builds.current()
        if segments := self._segments_in(old_folder):
            with self._builds.replacing() as new_folder, scratch_scope(self.spark):
                self._copy_refitted(old_folder, new_folder, segments)

    def census(self) -> DataFrame:
        """Return ``num_rows`` per ``segment``, ``cell`` and attribute combination."""
        _, counts_table = self._tables(self._builds.current())
        return counts_table.read()

    def search(
        self,
        searches: DataFrame,
        filters: Mapping[str, str] | None = None,
        limit: int = 10,
    ) -> DataFrame:
        """Return approximate nearest neighbours, with exact cosines, for each ``search_id`` with a valid ``embedding``.

        ``filters`` maps each attribute to the column of ``searches`` holding its filter value, as in ``SearchBatch``.
        """
        return self._search_in(
            self._builds.current(), searches, dict(filters or {}), limit
        )

    def _check_filters(self, filters: Mapping[str, str]) -> None:
        if unknown := set(filters) - set(self.attributes):
            raise ValueError(
                f"Cannot filter on {sorted(unknown)}; the index has the attributes {self.attributes}."
            )

    def _search_in(
        self, folder: str, searches: DataFrame, filters: Mapping[str, str], limit: int
    ) -> DataFrame:
        self._check_filters(filters)
        latest_segment = max(self._segments_in(folder), default=-1)
        centroids = self._centres(folder).read()
        vectors, counts = (table.read(latest_segment) for table in self._tables(folder))
        cell_stats = counts.join(centroids, "cell")
        (base_scan_rows,) = cell_stats.agg(
            F.sum("num_rows") * F.max("share_to_search")
        ).first()
        min_candidates = max(
            (base_scan_rows or 0) * max(1, limit / TUNING_TOP_K), limit
        )
        ranked = _rank_cells_by_similarity(
            cell_stats.select("cell", *filters, "num_rows", "embedding"),
            searches,
            filters,
        )
        probed_cells = ranked.filter(F.col("nearer_rows") < min_candidates).groupBy(
            "search_id"
        )
        probes = checkpoint(
            searches.join(
                probed_cells.agg(F.collect_list("cell").alias("cells")), "search_id"
            )
        )

        cell_ids = [
            cell for (cell,) in probes.select(F.explode("cells")).distinct().collect()
        ]
        candidates = vectors.drop(*self._extra_columns).filter(is_in("cell", cell_ids))
        hits = nearest_rows(candidates, probes, filters, limit, _in_probed_cells)
        return hits.select("search_id", "hit_rank", *DOCUMENT_KEY, "cosine_similarity")

    def _centres(self, folder: str) -> Table:
        schema = "cell int, embedding array<float>, fan_out int, fitted_through int, share_to_search double"
        return Table(self.spark, f"{folder}/centres", schema)

    def _tables(self, folder: str) -> tuple[Table, Table]:
        cell_ddl = ", ".join(
            filter(None, ["cell int", string_columns_ddl(self.attributes)])
        )
        extra_ddl = "".join(
            f", {name} {data_type}" for name, data_type in self._extra_columns.items()
        )
        vector_schema = f"{cell_ddl}, row_id bigint, embedding array<float>{extra_ddl}"
        return (
            Table(self.spark, f"{folder}/vectors", vector_schema, "segment", ["cell"]),
            Table(
                self.spark,
                f"{folder}/census",
                f"{cell_ddl}, num_rows bigint",
                "segment",
            ),
        )

    def _store(self, folder: str, rows: DataFrame, segment: int) -> None:
        self._store_segments(
            folder, rows.withColumn("segment", F.lit(segment)), [segment]
        )

    def _copy_refitted(
        self, old_folder: str, new_folder: str, segments: list[int]
    ) -> None:
        vectors_table, _ = self._tables(old_folder)
        self._store_segments(
            new_folder,
            vectors_table.read().filter(is_in("segment", segments)),
            segments,
        )

    def _store_segments(
        self, folder: str, rows: DataFrame, segments: list[int]
    ) -> None:
        (vectors_table, counts_table), centroids_table = self._tables(
            folder
        ), self._centres(folder)
        columns = [
            "segment",
            "row_id",
            *self.attributes,
            "embedding",
            *self._extra_columns,
        ]
        rows = materialize(rows.select(*columns))
        new_centroids = None
        if not (num_rows := rows.count()):
            assigned = rows.withColumn("cell", F.lit(0))
        elif centroids_table.parts():
            assigned = _assign_to_existing_cells(
                rows, centroids_table.read(), self.plan
            )
        else:
            assigned, new_centroids = _fit_and_assign_cells(rows, num_rows, self.plan)
        assigned = assigned.withColumn(
            "piece", F.pmod(F.xxhash64("row_id"), F.lit(PIECES_PER_CELL))
        )
        for segment in segments:
            vectors_table.put(
                assigned.filter(F.col("segment") == segment).hint(
                    "rebalance", "cell", "piece"
                ),
                segment,
            )

        written = union_all(map(vectors_table.read_part, segments)).drop(
            *self._extra_columns
        )
        counts = written.groupBy("segment", "cell", *self.attributes).agg(
            F.count("*").alias("num_rows")
        )
        if new_centroids is not None:
            scan_fraction = (
                _estimate_rows_to_scan(
                    written, counts.join(new_centroids, "cell"), self.plan
                )
                / num_rows
            )
            settings = {
                "fan_out": self.plan.fan_out,
                "fitted_through": segments[-1],
                "share_to_search": scan_fraction,
            }
            tuned = new_centroids.withColumns(
                {name: F.lit(value) for name, value in settings.items()}
            )
            centroids_table.replace(tuned.hint("rebalance"))
        # Write the row counts last, since they make the segment visible to searches.
        for segment in segments:
            counts_table.put(counts.filter(F.col("segment") == segment), segment)


def _fit_and_assign_cells(
    rows: DataFrame, num_rows: int, plan: ClusteringConfig
) -> tuple[DataFrame, DataFrame]:
    """Fit centroids, splitting oversized cells. Return ``rows`` with their ``cell``, and the centroid embeddings."""
    centroids = fit_centroids(rows, num_rows, plan)
    centroids_df = create_local_df(
        rows.sparkSession,
        enumerate(centroids.centres.tolist()),
        "cell int, embedding array<float>",
    )
    assigned, cell_sizes = _assign_top_level_cells(rows, centroids, plan)
    if (oversized_cells := materialize(cell_sizes.filter("blocks > 1"))).isEmpty():
        return assigned, centroids_df

    rows_to_reassign, other_rows = _split_by_cell_division(assigned, oversized_cells)
    subcells = fit_subcell_centroids(rows_to_reassign, oversized_cells, plan)
    exploded = subcells.select("cell", F.posexplode("centres"))
    subcell_centroids = exploded.select(plan.inner_cell("cell", F.col("pos")), "col")
    reassigned = _assign_subcells(rows_to_reassign, subcells, plan).select(
        *other_rows.columns
    )
    return other_rows.union(reassigned), centroids_df.union(subcell_centroids)


def _assign_to_existing_cells(
    rows: DataFrame, centroids: DataFrame, plan: ClusteringConfig
) -> DataFrame:
    """Assign each row a ``cell`` using the stored ``centroids``, collecting at most ``fan_out`` to the driver."""
    top_level = centroids.filter("cell < fan_out").toArrow().sort_by("cell")
    plan = replace(plan, fan_out=top_level["fan_out"][0].as_py())
    assigned, cell_sizes = _assign_top_level_cells(
        rows, Centroids(to_unit_vectors(top_level["embedding"])), plan
    )
    subcell_centroids = centroids.filter("cell >= fan_out").select(
        *plan.outer_cell("cell"), F.col("embedding").alias("centre")
    )
    if subcell_centroids.isEmpty():
        return assigned

    subcells = group_subcell_centroids(subcell_centroids, cell_sizes)
    rows_to_reassign, other_rows = _split_by_cell_division(
        assigned, subcells.drop("centres")
    )
    return other_rows.union(
        _assign_subcells(rows_to_reassign, subcells, plan).select(*other_rows.columns)
    )


def _assign_top_level_cells(
    rows: DataFrame, centroids: Centroids, plan: ClusteringConfig
) -> tuple[DataFrame, DataFrame]:
    """Return ``rows`` with their nearest ``cell``, and per-cell counts of rows (``residents``) and ``blocks``."""
    assigned = materialize(
        rows.withColumn("cell", centroids.nearest("embedding", 1)[0])
    )
    num_blocks = F.ceil(F.count("*") / plan.crowded_rows).alias("blocks")
    return assigned, assigned.groupBy("cell").agg(
        F.count("*").alias("residents"), num_blocks
    )


def _split_by_cell_division(
    assigned: DataFrame, split_cells: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the rows in ``split_cells``, joined to their cell sizes, and the remaining rows."""
    joined = lookup_join(assigned, split_cells, ["cell"], "left")
    return materialize(joined.filter("blocks IS NOT NULL")), joined.filter(
        "blocks IS NULL"
    ).select(*assigned.columns)


def _assign_subcells(
    rows: DataFrame, subcells: DataFrame, plan: ClusteringConfig
) -> DataFrame:
    nearest = find_nearest_subcells(rows, subcells.withColumn("probes", F.lit(1)))
    return nearest.withColumn("cell", plan.inner_cell("cell", F.col("parts")[0]))


def _rank_cells_by_similarity(
    cell_stats: DataFrame, searches: DataFrame, filters: Mapping[str, str]
) -> DataFrame:
    """Count the rows passing each search's filters in each cell (``num_rows``) and nearer cells (``nearer_rows``)."""
    per_cell = (
        compute_similarities(cell_stats, searches, filters)
        .groupBy("search_id", "cell")
        .agg(
            F.sum("num_rows").alias("num_rows"),
            F.max("cosine_similarity").alias("nearness"),
        )
    )
    by_similarity = Window.partitionBy("search_id").orderBy(F.desc("nearness"), "cell")
    return per_cell.withColumn(
        "nearer_rows", F.sum("num_rows").over(by_similarity) - F.col("num_rows")
    )


def _estimate_rows_to_scan(
    vectors: DataFrame, cell_stats: DataFrame, plan: ClusteringConfig
) -> int:
    """Estimate from sample queries how many rows to scan, nearest cell first, to reach the target recall."""
    sample_queries = create_local_df(
        vectors.sparkSession,
        plan.trials(vectors).items(),
        "search_id bigint, embedding array<float>",
    )
    neighbours = nearest_rows(vectors, sample_queries, {}, TUNING_TOP_K + 1).select(
        "search_id", "cell"
    )
    neighbour_cells = neighbours.join(
        _rank_cells_by_similarity(cell_stats, sample_queries, {}), ["search_id", "cell"]
    )
    nearer_rows, cell_size = neighbour_cells.agg(
        F.percentile("nearer_rows", TUNING_RECALL), F.median("num_rows")
    ).first()
    return math.ceil(SAFETY_FACTOR * (nearer_rows + cell_size))


def _in_probed_cells(rows: pa.RecordBatch, search: dict) -> np.ndarray:
    return np.isin(rows["cell"], search["cells"])
