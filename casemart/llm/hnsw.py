"""Approximate nearest-neighbour search by Euclidean distance, using one persisted HNSW graph per shard."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.batches import to_list_array
from casemart.llm.arrays import lengths_to_offsets, flatten_lists
from casemart.llm.shards import (
    QUERIES_PER_BLOCK,
    all_finite,
    assign_hash_shards,
    to_hit_table,
    merge_hits,
    search_shards,
)
from casemart.llm.small_world import (
    LOCKSTEP_BATCH_SIZE,
    NO_NODE,
    Graph,
    downcast_if_lossless,
)
from casemart.sources.folders import literal_path

# One row per node. ``neighbours`` is flattened: ``2 * links`` slots for layer 0, then ``links`` per upper layer.
_SCHEMA = "shard int, node int, level int, neighbours array<int>, vec_ids array<bigint>, embedding array<double>"


class HnswIndex:
    """An HNSW index stored as Parquet under ``path``.

    An input or query vector is ignored if its id is null, if it is null, empty or all zeros, or if it has a null or
    non-finite component. Only vectors of the same dimension are compared. Duplicate rows and queries count once.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.nodes = spark.read.schema(_SCHEMA).parquet(literal_path(path))

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        path: str,
        shard_size: int = 8192,
        links: int = 16,
        beam: int = 64,
    ) -> HnswIndex:
        """Index every valid ``embedding`` by its ``vec_id`` and write the index to the new directory ``path``.

        Rows are hash-sharded by id, so duplicate vectors cause no skew. Within a shard, duplicates share one node;
        otherwise they would fill each other's neighbour lists. Each new node selects ``links`` neighbours using a
        beam search of width ``beam``.
        """

        def build_shard(shard: pa.Table) -> pa.Table:
            return pa.concat_tables(
                _build_graph_rows(group, links, beam)
                for group in _group_by_dimension(shard).values()
            )

        rows, _ = assign_hash_shards(
            _filter_valid_vectors(vectors, "vec_id"), "vec_id", shard_size, "shard"
        )
        nodes = rows.groupBy("shard", "embedding").agg(
            F.sort_array(F.collect_set("vec_id")).alias("vec_ids")
        )
        nodes = nodes.withColumn(
            "lot", F.shiftrightunsigned(F.xxhash64("embedding"), 1)
        )
        nodes.groupBy("shard").applyInArrow(build_shard, _SCHEMA).write.parquet(path)
        return cls(vectors.sparkSession, path)

    def search(
        self,
        queries: DataFrame,
        k: int,
        beam: int = 96,
        block_size: int = QUERIES_PER_BLOCK,
    ) -> DataFrame:
        """Find ``k`` approximate nearest neighbours per query (``query_id``, ``embedding``) with beam width ``beam``.

        Returns ``query_id``, ``rank``, ``vec_id`` and ``score``, the exact distance in double precision. A query's
        own id is excluded from its results, and ties are broken by the smaller id.
        """

        def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
            graphs, hits = _group_by_dimension(shard), []
            for dim, dim_queries in _group_by_dimension(block).items():
                if dim in graphs:
                    hits += _search_nearest_neighbours(
                        graphs[dim].sort_by("node"), dim_queries, k, max(beam, k + 1)
                    )
            return to_hit_table(hits, pa.float64())

        shard_count = 1 + (self.nodes.agg(F.max("shard")).first()[0] or 0)
        hits = search_shards(
            self.nodes,
            shard_count,
            _filter_valid_vectors(queries, "query_id"),
            search_shard,
            "double",
            block_size,
        )
        return merge_hits(hits, F.asc("score"), k)


def _filter_valid_vectors(vectors: DataFrame, id_column: str) -> DataFrame:
    typed = vectors.select(
        F.col(id_column).cast("bigint"), F.col("embedding").cast("array<double>")
    ).dropna()
    return typed.filter(
        all_finite(F.col("embedding"))
        & F.exists("embedding", lambda component: component != 0)
    )


def _group_by_dimension(table: pa.Table) -> dict[int, pa.Table]:
    dims = pc.list_value_length(table["embedding"])
    return {
        dim: table.filter(pc.equal(dims, dim)) for dim in pc.unique(dims).to_pylist()
    }


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    return flatten_lists(table["embedding"])[0].reshape(len(table), -1)


def _layer_slots(levels: np.ndarray, links: int) -> list[np.ndarray]:
    """Return the indices of each layer's neighbour lists within the nodes' concatenated ``neighbours`` arrays."""
    starts = lengths_to_offsets((levels + 2) * links)[:-1, None]
    upper_slots = [
        starts[levels >= level] + (level + 1) * links + np.arange(links)
        for level in range(1, levels[0] + 1)
    ]
    return [starts + np.arange(2 * links), *upper_slots]


def _build_graph_rows(nodes: pa.Table, links: int, beam: int) -> pa.Table:
    """Build an HNSW graph and return one row per node.

    Levels are geometrically distributed and derived from a hash, so a retried task builds the same graph.
    """
    nodes = nodes.sort_by("lot")
    vectors = _to_embedding_matrix(nodes)
    levels = (
        -np.log((nodes["lot"].to_numpy() + 1.0) / 2.0**63) / np.log(links)
    ).astype(np.int32)
    offsets = lengths_to_offsets((levels + 2) * links)
    neighbours = np.empty(offsets[-1], np.int32)
    graph = Graph.build(downcast_if_lossless(vectors), levels, links, beam)
    for slots, layer in zip(_layer_slots(levels, links), graph.layers, strict=True):
        neighbours[slots] = layer
    return pa.table(
        {
            "shard": nodes["shard"],
            "node": np.arange(len(nodes), dtype=np.int32),
            "level": levels,
            "neighbours": pa.ListArray.from_arrays(offsets, neighbours),
            "vec_ids": nodes["vec_ids"].cast(pa.list_(pa.int64())),
            "embedding": to_list_array(vectors),
        }
    )


def _search_nearest_neighbours(
    nodes: pa.Table, queries: pa.Table, k: int, beam: int
) -> list[tuple[int, int, float]]:
    vectors = _to_embedding_matrix(nodes)
    levels = nodes["level"].to_numpy()
    vec_ids = nodes["vec_ids"].to_pylist()
    neighbours, lengths = flatten_lists(nodes["neighbours"])
    graph = Graph(
        downcast_if_lossless(vectors),
        [
            neighbours[slots]
            for slots in _layer_slots(levels, lengths[0] // (levels[0] + 2))
        ],
    )

    hits = []
    for start in range(0, len(queries), LOCKSTEP_BATCH_SIZE):
        block = queries.slice(start, LOCKSTEP_BATCH_SIZE)
        query_vectors = _to_embedding_matrix(block)
        beams = graph.nearest(downcast_if_lossless(query_vectors), beam)
        for query_id, query_vector, candidates in zip(
            block["query_id"].to_pylist(), query_vectors, beams, strict=True
        ):
            candidates = candidates[candidates != NO_NODE]
            distances = np.sqrt(
                np.square(vectors[candidates] - query_vector).sum(axis=1)
            ).tolist()
            ranked = sorted(
                (distance, vec_id)
                for distance, node in zip(distances, candidates.tolist(), strict=True)
                for vec_id in vec_ids[node][: k + 1]
                if vec_id != query_id
            )
            hits += [(query_id, vec_id, distance) for distance, vec_id in ranked[:k]]
    return hits
