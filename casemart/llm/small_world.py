"""Hierarchical navigable small-world (HNSW) graph for one shard (Malkov and Yashunin, 2018).

Searches are batched and advance in lockstep, one expansion each, so the work is vectorized in NumPy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from casemart.llm.arrays import lengths_to_segment_ids, ranges, runs

NO_NODE = -1

# Number of searches per batch. Each tracks visited nodes using one byte per node.
LOCKSTEP_BATCH_SIZE = 512

# A beam entry is packed into one integer so a plain sort ranks it: the upper 32 bits of its float64 distance, then
# the node id, then an expanded flag in the lowest bit. An empty slot sorts last and decodes as an expanded NO_NODE.
_EMPTY_SLOT = np.iinfo(np.int64).max

# Vector components processed per batch during neighbour selection, sized to fit the CPU cache.
_CACHED_COMPONENTS = 1 << 17

# Squared distances fit in float32 when each vector's largest absolute component is within these bounds.
_FLOAT32_SAFE_RANGE = (1e-10, 1e15)


def downcast_if_lossless(vectors: np.ndarray) -> np.ndarray:
    """Cast ``vectors`` to float32 when safe and lossless, which halves the memory read during a search."""
    max_abs = np.abs(vectors).max(axis=1)
    if (
        _FLOAT32_SAFE_RANGE[0] <= max_abs.min()
        and max_abs.max() <= _FLOAT32_SAFE_RANGE[1]
    ):
        if np.array_equal(downcast := vectors.astype(np.float32), vectors):
            return downcast
    return vectors


@dataclass
class Graph:
    """HNSW graph over distinct ``vectors``, sorted by descending level so each layer holds a prefix of them.

    ``layers[0]`` is the base layer. Each layer has one adjacency list per node, padded with :data:`NO_NODE`.
    """

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(
        cls, vectors: np.ndarray, levels: np.ndarray, links: int, beam: int
    ) -> Graph:
        """Build the layers top-down, inserting nodes in batches that grow with the layer."""
        graph = cls(vectors, [])
        for level in range(levels[0], -1, -1):
            upper_layer_size = len(graph.layers[0]) if graph.layers else 0
            layer = np.full(
                (np.sum(levels >= level), links if level else 2 * links),
                NO_NODE,
                np.int32,
            )
            graph.layers.insert(0, layer)
            inserted = 1
            while inserted < len(layer):
                new_nodes = np.arange(
                    inserted,
                    min(
                        len(layer),
                        inserted + min(LOCKSTEP_BATCH_SIZE, 1 + inserted // 4),
                    ),
                )
                entry_points = (
                    graph._descend(vectors[new_nodes])
                    if inserted >= upper_layer_size
                    else np.zeros(len(new_nodes), np.int32)
                )
                candidates = graph._walk(
                    layer,
                    vectors[new_nodes],
                    entry_points,
                    max(links, min(beam, inserted)),
                )
                graph._connect(
                    layer, new_nodes, graph._diverse(new_nodes, candidates, links)
                )
                inserted += len(new_nodes)
        return graph

    def nearest(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return ``beam`` approximate nearest neighbours per query, unordered and padded with :data:`NO_NODE`."""
        return self._walk(self.layers[0], queries, self._descend(queries), beam)

    def _descend(self, queries: np.ndarray) -> np.ndarray:
        entry_points = np.zeros(len(queries), np.int32)
        for layer in self.layers[:0:-1]:
            entry_points = self._walk(layer, queries, entry_points, 1)[:, 0]
        return entry_points

    def _walk(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> np.ndarray:
        """Run a beam search on one layer, expanding each beam's nearest unexpanded node until none remain."""
        active = np.arange(len(queries))
        beams = np.full((len(queries), beam), _EMPTY_SLOT)
        beams[:, 0] = self._entries(queries, entry_points)
        results = np.empty(beams.shape, np.int32)
        # Each search's slice of the mask starts with a slot for NO_NODE padding.
        mask_offsets = active * (len(layer) + 1) - NO_NODE
        unvisited = np.ones(len(queries) * (len(layer) + 1), bool)
        unvisited[mask_offsets + NO_NODE] = unvisited[mask_offsets + entry_points] = (
            False
        )

        while len(active):
            next_slots = np.arange(len(active)), (beams.astype(np.int8) & 1).argmin(
                axis=1
            )
            if (finished := beams[next_slots] & 1 == 1).any():
                results[active[finished]] = _decode_node_ids(beams[finished])
                active = active[~finished]
                beams = beams[~finished]
                continue
            beams[next_slots] |= 1
            neighbours = layer.take(_decode_node_ids(beams[next_slots]), axis=0)
            mask_indices = (neighbours + mask_offsets[active, None]).ravel()
            new_indices = np.flatnonzero(unvisited.take(mask_indices))
            unvisited[mask_indices[new_indices]] = False

            candidates = np.full(neighbours.size, _EMPTY_SLOT)
            candidates[new_indices] = self._entries(
                queries.take(active[new_indices // neighbours.shape[1]], axis=0),
                neighbours.take(new_indices),
            )
            beams = np.sort(
                np.hstack([beams, candidates.reshape(neighbours.shape)]), axis=1
            )[:, :beam]
        return results

    def _entries(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Pack each node and its squared distance to the corresponding query into an unexpanded beam entry."""
        deltas = self.vectors.take(nodes, axis=0) - queries
        return (
            np.einsum("ij,ij->i", deltas, deltas).astype(float).view(np.int64)
            >> 32
            << 32
            | nodes << 1
        )

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, count: int
    ) -> np.ndarray:
        """Select ``count`` neighbours per node: those closer to it than to any already selected, then the next nearest."""
        candidates, occludes = map(
            np.concatenate,
            zip(*self._shadows(nodes, candidates, 4 * count), strict=True),
        )
        eligible = candidates != NO_NODE
        for i in range(candidates.shape[1] - 1):
            eligible &= ~(occludes[:, i] & eligible[:, i, None])
        return np.take_along_axis(
            candidates, np.argsort(~eligible, axis=1, kind="stable")[:, :count], axis=1
        )

    def _shadows(
        self, nodes: np.ndarray, candidates: np.ndarray, count: int
    ) -> Iterator[tuple]:
        """Yield, per node batch, the ``count`` nearest candidates and a mask of the farther ones each occludes."""
        batch_size = max(
            1, _CACHED_COMPONENTS // (candidates.shape[1] * self.vectors.shape[1])
        )
        is_farther = ~np.tri(min(count, candidates.shape[1]), dtype=bool)
        for start in range(0, len(nodes), batch_size):
            node_vectors = self.vectors[nodes[start : start + batch_size], None]
            batch_candidates = candidates[start : start + batch_size]
            deltas = self.vectors.take(batch_candidates, axis=0) - node_vectors
            # Use NaN for padding because it sorts last, even after a distance that overflowed to infinity.
            distances = np.where(
                batch_candidates == NO_NODE,
                np.nan,
                np.einsum("nij,nij->ni", deltas, deltas),
            )
            order = (
                np.arange(len(batch_candidates))[:, None],
                np.argsort(distances, axis=1)[:, :count],
            )
            deltas = deltas[order]
            # Candidate j is closer to candidate i than to the node if 2 * dot(delta_i, delta_j) > |delta_i|^2.
            dot_products = deltas @ np.ascontiguousarray(deltas.transpose(0, 2, 1))
            yield batch_candidates[order], (
                dot_products > distances[order][:, :, None] / 2
            ) & is_farther

    def _connect(
        self, layer: np.ndarray, new_nodes: np.ndarray, neighbours: np.ndarray
    ) -> None:
        """Add bidirectional edges between ``new_nodes`` and ``neighbours``, pruning adjacency lists that overflow."""
        layer[new_nodes, : neighbours.shape[1]] = neighbours
        valid_indices = np.nonzero(neighbours != NO_NODE)
        order = np.argsort(neighbours[valid_indices], kind="stable")
        targets = neighbours[valid_indices][order]
        sources = new_nodes[valid_indices[0]][order]
        starts, counts = runs(targets)
        reverse_edges = np.full((len(starts), counts.max()), NO_NODE, np.int32)
        reverse_edges[lengths_to_segment_ids(counts), ranges(0, counts)] = sources

        targets = targets[starts]
        max_degree = layer.shape[1]
        merged = -np.sort(-np.hstack([layer[targets], reverse_edges]), axis=1)
        layer[targets] = merged[:, :max_degree]
        overflowing = np.flatnonzero(merged[:, max_degree] != NO_NODE)
        for start in range(0, len(overflowing), LOCKSTEP_BATCH_SIZE):
            rows = overflowing[start : start + LOCKSTEP_BATCH_SIZE]
            layer[targets[rows]] = self._diverse(
                targets[rows], merged[rows], max_degree
            )


def _decode_node_ids(entries: np.ndarray) -> np.ndarray:
    return entries.astype(np.int32) >> 1
