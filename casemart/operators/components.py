"""Connected components of a graph with integer node IDs."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemart.operators.lookup import lookup_join, lookup_join_all
from casemart.runtime import materialize


def connected_components(edges: DataFrame, max_task_edges: int = 200_000) -> DataFrame:
    """Return ``node`` and ``component`` for every node in ``edges``, whose endpoints are columns ``a`` and ``b``.

    Uses randomized contraction: each iteration merges every node into its neighbour with the lowest random hash.
    This shrinks any graph, including long chains, by a constant factor, so the number of iterations is logarithmic
    (Bögeholz, Brand and Todor, ICDE 2020). Once at most ``max_task_edges`` edges remain, a single task runs
    union-find on them. Each component is identified by one of its nodes.
    """
    node_mappings = []
    edges = materialize(_deduplicate_edges(edges))
    while edges.count() > max_task_edges:
        node_mapping = materialize(
            _find_min_hash_neighbours(edges, seed=len(node_mappings))
        )
        node_mappings.append(node_mapping)
        lookups = [
            (node_mapping.toDF(endpoint, f"merged_{endpoint}"), [endpoint])
            for endpoint in ("a", "b")
        ]
        remapped_edges = lookup_join_all(
            edges.withColumn("edge", F.struct("a", "b")), lookups, spread_by="edge"
        )
        edges = materialize(
            _deduplicate_edges(
                remapped_edges.selectExpr("merged_a AS a", "merged_b AS b")
            )
        )

    components = edges.coalesce(1).mapInArrow(
        _union_find, "node bigint, component bigint"
    )
    for node_mapping in reversed(node_mappings):
        joined_df = lookup_join(
            node_mapping,
            materialize(components.toDF("into", "component")),
            ["into"],
            "left",
            spread_by="node",
        )
        components = joined_df.select(
            "node", F.coalesce("component", "into").alias("component")
        )
    return components


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _find_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    neighbours = edges.selectExpr(
        "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)"
    )
    return neighbours.groupBy("node").agg(
        F.min_by("neighbour", F.xxhash64(F.lit(seed), "neighbour")).alias("into")
    )


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parent: dict[int, int] = {}

    def find_root(node: int) -> int:
        while parent.setdefault(node, node) != node:
            parent[node] = node = parent[parent[node]]
        return node

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist(), strict=True):
            min_root, max_root = sorted((find_root(a), find_root(b)))
            parent[max_root] = min_root
    if parent:
        yield pa.record_batch(
            {"node": list(parent), "component": [find_root(node) for node in parent]}
        )
