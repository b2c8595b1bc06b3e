"""Validate approximate vector queries against brute-force results."""

from collections import defaultdict

import numpy as np
import pytest
from casemart.runtime import create_local_df
from casemart.search import neighbours
from casemart.search import vectors as exact
from casemart.search.cells import ClusteringConfig
from casemart.search.vector_index import VectorIndex
from tests.support import Interrupted, interrupt_write, collect_sorted_rows

TOLERANCE = 1e-6


def normalize_embeddings(embeddings) -> np.ndarray:
    matrix = np.array(list(embeddings), dtype=float).reshape(-1, 32)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def group_and_validate_rankings(rows) -> dict:
    """Group (query_id, rank, neighbour_id, cosine, ...) rows by query and check that hits are unique and ordered."""
    rankings = defaultdict(list)
    for query_id, rank, *hit in sorted(rows):
        rankings[query_id].append(hit)
        assert rank == len(rankings[query_id])
    for hits in rankings.values():
        assert len({neighbour_id for neighbour_id, *_ in hits}) == len(hits)
        assert all(a[1] >= b[1] - 1e-9 for a, b in zip(hits, hits[1:]))
    return rankings


def compute_neighbour_recall(neighbour_rows, source_rows) -> float:
    """Validate each neighbour against the (row_id, label, embedding) ``source_rows`` and return the recall."""
    points = normalize_embeddings(embedding for _, _, embedding in source_rows)
    index_by_id = {row_id: n for n, (row_id, _, _) in enumerate(source_rows)}
    k = min(5, len(source_rows) - 1)
    true_positives = 0
    for row_id, hits in group_and_validate_rankings(neighbour_rows).items():
        cosines = points @ points[index_by_id[row_id]]
        kth_best = np.partition(np.delete(cosines, index_by_id[row_id]), -k)[-k]
        assert len(hits) <= k
        for neighbour_id, cosine, same_label in hits:
            assert (
                neighbour_id != row_id
                and abs(cosine - cosines[index_by_id[neighbour_id]]) < TOLERANCE
            )
            assert same_label == (
                source_rows[index_by_id[row_id]][1]
                == source_rows[index_by_id[neighbour_id]][1]
            )
            true_positives += cosine >= kth_best - TOLERANCE
    return true_positives / (k * len(source_rows)) if k > 0 else 1.0


def generate_random_rows(count: int, seed: int = 3) -> list[tuple]:
    points = np.random.default_rng(seed).normal(size=(count, 32)).astype(np.float32)
    return [(n, "ab"[n % 2], point.tolist()) for n, point in enumerate(points)]


def create_embeddings_df(spark, rows):
    return create_local_df(
        spark, rows, "row_id bigint, kind string, embedding array<float>"
    )


def test_neighbour_recall_for_unclustered_vectors_in_oversized_cells(
    spark, as_if_large
):
    rows = generate_random_rows(500)
    rows += [(1000 + n, "ab"[n % 2], rows[0][2]) for n in range(250)]
    neighbours_df = neighbours.nearest_neighbours(
        create_embeddings_df(spark, rows),
        "kind",
        plan=ClusteringConfig(crowded_rows=16),
    )
    assert compute_neighbour_recall(neighbours_df.collect(), rows) >= 0.85


@pytest.mark.parametrize("count", [1, 2, 4])
def test_nearest_neighbours_returns_all_other_rows_for_small_inputs(spark, count):
    rows = generate_random_rows(count)
    assert (
        compute_neighbour_recall(
            neighbours.nearest_neighbours(
                create_embeddings_df(spark, rows), "kind"
            ).collect(),
            rows,
        )
        == 1
    )


def test_vector_index_splits_oversized_cells_and_rebuilds_atomically(spark, tmp_path):
    index = VectorIndex(
        spark, str(tmp_path), ["kind"], ClusteringConfig(fan_out=10, crowded_rows=60)
    )
    index.build(
        embeddings_df := create_embeddings_df(spark, generate_random_rows(2000))
    )
    cell_sizes = [
        size for _, size in index.census().groupBy("cell").sum("num_rows").collect()
    ]
    assert sum(cell_sizes) == 2000 and max(cell_sizes) <= 60

    with interrupt_write("census"), pytest.raises(Interrupted):
        index.build(create_embeddings_df(spark, generate_random_rows(20, seed=4)))
    searches_df = create_embeddings_df(spark, generate_random_rows(30, seed=5)).toDF(
        "search_id", "wanted", "embedding"
    )
    exact_hits = collect_sorted_rows(
        exact.nearest_rows(embeddings_df, searches_df, {"kind": "wanted"}),
        "search_id",
        "row_id",
    )
    approx_hits = collect_sorted_rows(
        index.search(searches_df, {"kind": "wanted"}), "search_id", "row_id"
    )
    assert len(approx_hits) == len(exact_hits) and len(
        set(approx_hits) & set(exact_hits)
    ) >= 0.9 * len(exact_hits)


def test_vector_index_assigns_new_segments_to_existing_cells(spark, tmp_path):
    first_df = create_embeddings_df(spark, generate_random_rows(600))
    second_df = create_embeddings_df(spark, generate_random_rows(900))
    index = VectorIndex(
        spark,
        str(tmp_path),
        ["kind"],
        ClusteringConfig(fan_out=6, crowded_rows=100, passes=1),
    )
    index.build(create_embeddings_df(spark, []))
    index.add(first_df, 1)
    index = VectorIndex(spark, str(tmp_path), ["kind"])
    searches_df = create_embeddings_df(spark, generate_random_rows(900)[590:610]).toDF(
        "search_id", "wanted", "embedding"
    )

    def find_exact_matches() -> list:
        hits_df = index.search(searches_df, {"kind": "wanted"})
        return collect_sorted_rows(
            hits_df.filter(f"cosine_similarity > {1 - TOLERANCE}"), "segment", "row_id"
        )

    with interrupt_write("census"), pytest.raises(Interrupted):
        index.add(second_df, 2)
    assert find_exact_matches() == [(1, n) for n in range(590, 600)]
    index.add(second_df, 2)
    index.add(second_df, 2)
    assert find_exact_matches() == [(1, n) for n in range(590, 600)] + [
        (2, n) for n in range(590, 610)
    ]

    # Segment 2 includes every row of segment 1, and those rows must map to the same top-level and nested cells.
    cell_sizes = (
        index.census()
        .groupBy("cell")
        .pivot("segment", [1, 2])
        .sum("num_rows")
        .fillna(0)
        .collect()
    )
    assert (
        all(first_size <= second_size for _, first_size, second_size in cell_sizes)
        and min(cell_sizes).cell < 6 <= max(cell_sizes).cell
    )
    index.clear(1)
    assert find_exact_matches() == [(2, n) for n in range(590, 610)]


def test_vector_index_refits_centroids_when_new_rows_overflow_a_cell(spark, tmp_path):
    new_topic_df = create_embeddings_df(
        spark,
        [
            (n, kind, [x + 3 for x in point])
            for n, kind, point in generate_random_rows(600, seed=4)
        ],
    )
    index = VectorIndex(
        spark, str(tmp_path), ["kind"], ClusteringConfig(crowded_rows=150, passes=1)
    )
    index.build(create_embeddings_df(spark, generate_random_rows(100)))

    def count_rows_by(column: str) -> dict[int, int]:
        return dict(index.census().groupBy(column).sum("num_rows").collect())

    with interrupt_write("centres"), pytest.raises(Interrupted):
        index.add(new_topic_df, 1)
    assert (
        count_rows_by("segment") == {0: 100, 1: 600}
        and max(count_rows_by("cell").values()) > 300
    )
    index.add(new_topic_df, 1)
    assert (
        count_rows_by("segment") == {0: 100, 1: 600}
        and max(count_rows_by("cell").values()) <= 150
        and index.overflow() == 0
    )

    searches_df = new_topic_df.filter("row_id < 20").toDF(
        "search_id", "wanted", "embedding"
    )
    exact_hits = collect_sorted_rows(
        exact.nearest_rows(new_topic_df, searches_df, {}), "search_id", "row_id"
    )
    approx_hits = collect_sorted_rows(
        index.search(searches_df).filter("segment = 1"), "search_id", "row_id"
    )
    assert len(set(approx_hits) & set(exact_hits)) >= 0.9 * len(exact_hits)


def test_unsplittable_duplicate_vectors_do_not_trigger_refit(spark, tmp_path):
    duplicate_rows = [(100 + n, *generate_random_rows(1)[0][1:]) for n in range(300)]
    index = VectorIndex(
        spark, str(tmp_path), ["kind"], ClusteringConfig(crowded_rows=50, passes=1)
    )
    index.build(create_embeddings_df(spark, generate_random_rows(100) + duplicate_rows))
    index.add(create_embeddings_df(spark, generate_random_rows(20, seed=4)), 1)
    assert index.segments() == [0, 1] and index.unused_folders() == []


def test_vector_index_rejects_undeclared_filter(spark, tmp_path):
    with pytest.raises(ValueError, match="age_range"):
        VectorIndex(spark, str(tmp_path)).search(
            spark.range(1), {"age_range": "wanted_age"}
        )


def test_exact_search_returns_same_hits_above_inline_limit(
    spark, as_if_large, monkeypatch
):
    embeddings_df = create_embeddings_df(
        spark,
        generate_random_rows(60)
        + [(100 + n, "a", generate_random_rows(1)[0][2]) for n in range(30)],
    )
    searches_df = create_embeddings_df(spark, generate_random_rows(7)).toDF(
        "search_id", "wanted_kind", "embedding"
    )

    def collect_hits() -> list:
        hits_df = exact.nearest_rows(
            embeddings_df, searches_df, {"kind": "wanted_kind"}, limit=3
        )
        return collect_sorted_rows(hits_df, "search_id", "hit_rank", "row_id")

    inline_hits = collect_hits()
    monkeypatch.setattr(exact, "MAX_INLINE_SEARCHES", 1)
    monkeypatch.setattr(exact, "TILE_ROWS", 20)
    assert collect_hits() == inline_hits
    assert inline_hits[:3] == [(0, 1, 0), (0, 2, 100), (0, 3, 101)]


def compute_kmeans_cost(points: np.ndarray, num_clusters: int, seed: int) -> float:
    rng = np.random.default_rng(seed)
    centroids = points[[rng.integers(len(points))]]
    while len(centroids) < num_clusters:
        squared_distances = compute_squared_distances(points, centroids).min(axis=1)
        centroids = np.vstack(
            [
                centroids,
                points[
                    rng.choice(
                        len(points), p=squared_distances / squared_distances.sum()
                    )
                ],
            ]
        )
    previous_labels = None
    while not np.array_equal(
        previous_labels,
        labels := compute_squared_distances(points, centroids).argmin(axis=1),
    ):
        centroids = np.array(
            [points[labels == n].mean(axis=0) for n in np.unique(labels)]
        )
        previous_labels = labels
    return compute_squared_distances(points, centroids).min(axis=1).sum()


def compute_squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (1 - 2 * points @ centroids.T + (centroids**2).sum(axis=1)).clip(min=0)
