import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from casemart.llm import queries
from casemart.llm.hnsw import HnswIndex
from casemart.llm.maxscore import quantize, top_inner_products
from casemart.llm.queries_sql import TOP_INNER_PRODUCTS
from casemart.llm.small_world import NO_NODE, Graph, downcast_if_lossless
from casemart.runtime import create_local_df
from tests.llm.support import read_input_rows
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_data_dir,
    sort_rows,
    collect_sorted_rows,
)

SCHEMA = "vec_id bigint, embedding array<float>"
INVALID_VECTOR_ROWS = [
    (90, None),
    (91, [1.0, None]),
    (92, [math.nan, 1.0]),
    (93, [1.0, -math.inf]),
    (None, [1.0, 1.0]),
]


def as_queries(vectors_df):
    return vectors_df.withColumnRenamed("vec_id", "query_id")


def compute_expected_top_k(
    metric, vectors: dict, query_ids, k: int, sign: int = 1
) -> list[tuple]:
    hits = []
    for query_id in query_ids:
        ranked = sorted(
            (sign * metric(vectors[query_id], vectors[vec_id]), vec_id)
            for vec_id in vectors
            if vec_id != query_id
        )
        hits += [
            (query_id, rank, vec_id, sign * score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return sort_rows(hits)


def inner_product(a: dict, b: dict) -> int:
    return sum(weight * b.get(term, 0) for term, weight in a.items())


@pytest.mark.parametrize("lowest_weight", [1, -9], ids=["positive", "signed"])
def test_maxscore_matches_brute_force_on_sparse_vectors(
    spark, as_if_large, lowest_weight
):
    rng = random.Random(lowest_weight)
    vectors = {
        n: {
            int(rng.paretovariate(0.6)): rng.randint(lowest_weight, 9)
            for _ in range(n % 12)
        }
        for n in range(900)
    }
    vectors |= dict.fromkeys(range(900, 1200), vectors[11])
    schema = "vec_id bigint, terms array<bigint>, weights array<int>"
    df = create_local_df(
        spark,
        [(n, [*vector], [*vector.values()]) for n, vector in vectors.items()],
        schema,
    )
    hits_df = top_inner_products(
        df, as_queries(df.filter("vec_id % 11 = 0")), 5, shard_size=400, block_size=50
    )
    assert collect_sorted_rows(hits_df) == compute_expected_top_k(
        inner_product, vectors, range(0, 1200, 11), 5, sign=-1
    )


def test_maxscore_handles_edge_case_vectors(spark):
    valid_rows = [
        (0, [0.5, -0.001]),
        (1, [0.0, 0.0]),
        (2, [-1.0, 0.25]),
        (3, [1e7]),
        (4, []),
        (5, [1e7, 1.0, 1.0]),
    ]
    input_df = create_local_df(
        spark, [*valid_rows, valid_rows[2], *INVALID_VECTOR_ROWS], SCHEMA
    )
    quantized_df = quantize(input_df.withColumn("terms", F.lit(1))).withColumn(
        "shard", F.lit("own")
    )
    vectors = {
        n: dict(enumerate(math.floor(256 * x) for x in vector))
        for n, vector in valid_rows
    }
    assert collect_sorted_rows(
        top_inner_products(quantized_df, as_queries(quantized_df), 9)
    ) == compute_expected_top_k(inner_product, vectors, vectors, 9, -1)


def test_maxscore_scores_large_values_without_overflow(spark):
    large_value, int64_max = 2.0**40, 2**63 - 1
    embeddings = [
        [0.5, 0.25],
        [large_value, 1.0],
        [large_value, large_value],
        [large_value, -large_value],
        [-large_value, 0.0],
        [1e30, 1.0],
        [0.0, -1.0],
        [large_value, 2.0],
    ]
    quantized_df = quantize(create_local_df(spark, enumerate(embeddings), SCHEMA))
    vectors = {
        n: dict(enumerate(min(int(256 * x), int64_max) for x in vector))
        for n, vector in enumerate(embeddings)
    }
    expected = compute_expected_top_k(
        lambda a, b: max(-int64_max, min(inner_product(a, b), int64_max)),
        vectors,
        vectors,
        6,
        sign=-1,
    )
    assert (
        collect_sorted_rows(
            top_inner_products(quantized_df, as_queries(quantized_df), 6, shard_size=3)
        )
        == expected
    )


def test_top_k_query_matches_sql(spark):
    data_dir = get_data_dir("sf0.1")
    assert_matches_sql(
        queries.top_inner_products(spark, data_dir), TOP_INNER_PRODUCTS, data_dir
    )


@pytest.mark.parametrize("clusters", [1, 30])
def test_graph_recall_is_at_least_90_percent(clusters):
    rng = np.random.default_rng(clusters)
    vectors = (
        rng.normal(size=(3000, 48))
        + 5 * rng.normal(size=(clusters, 48))[rng.integers(clusters, size=3000)]
    )
    levels = np.sort(rng.geometric(15 / 16, 3000) - 1)[::-1]
    graph = Graph.build(vectors, levels, links=16, beam=64)
    assert len(graph.layers) > 1 and all(
        (layer < len(layer)).all() for layer in graph.layers
    )
    assert (graph.layers[0] != NO_NODE).any(axis=1).all()

    query_vectors = vectors[::30] + rng.normal(size=(100, 48))
    ground_truth = [
        np.argsort(np.linalg.norm(vectors - query, axis=1))[:10]
        for query in query_vectors
    ]
    assert (
        np.mean(
            [
                np.isin(expected, actual)
                for expected, actual in zip(
                    ground_truth, graph.nearest(query_vectors, 96)
                )
            ]
        )
        >= 0.9
    )


@pytest.mark.parametrize(
    ("scale", "offset", "precision"),
    [
        (1, 0, np.float32),
        (2.0**100, 0, np.float64),
        (2.0**-100, 0, np.float64),
        (1, 1e9, np.float64),
    ],
    ids=["plain", "huge", "tiny", "far"],
)
def test_graph_uses_float32_only_when_lossless(scale, offset, precision):
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((500, 8), np.float32).astype(float) * scale + offset
    graph = Graph.build(
        downcast_if_lossless(vectors),
        np.sort(rng.geometric(15 / 16, 500) - 1)[::-1],
        links=8,
        beam=32,
    )
    ground_truth = [
        np.argsort(np.linalg.norm(vectors - query, axis=1))[:10]
        for query in vectors[::10]
    ]
    recall = np.mean(
        [
            np.isin(expected, actual)
            for expected, actual in zip(
                ground_truth, graph.nearest(graph.vectors[::10], 32)
            )
        ]
    )
    assert graph.vectors.dtype == precision and recall >= 0.98


def test_persisted_hnsw_index_handles_edge_case_vectors(spark, as_if_large, tmp_path):
    vectors = {
        n: [float(n % 10 + 1), float(n // 10)] for n in range(80)
    } | dict.fromkeys(range(100, 160), [3.0, 3.0])
    vectors_3d = {200: [1.0, 2.0, 3.0], 201: [1.0, 2.0, 5.0]}
    rows = [
        *vectors.items(),
        *vectors_3d.items(),
        (5, vectors[5]),
        (94, [0.0, -0.0]),
        (95, []),
        (96, [1.0]),
        *INVALID_VECTOR_ROWS,
    ]
    df = create_local_df(spark, rows, SCHEMA).withColumns(
        dict.fromkeys(["shard", "level"], F.lit("own"))
    )
    HnswIndex.build(df, str(tmp_path / "index"), shard_size=50)

    hits_df = HnswIndex(spark, str(tmp_path / "index")).search(
        as_queries(df), 10, block_size=80
    )
    assert_same_rows(
        hits_df.collect(),
        compute_expected_top_k(math.dist, vectors, vectors, 10)
        + compute_expected_top_k(math.dist, vectors_3d, vectors_3d, 10),
    )


def test_empty_input_returns_no_hits(spark, tmp_path):
    empty_df = create_local_df(spark, [], SCHEMA)
    non_empty_df = create_local_df(spark, [(1, [1.0])], SCHEMA)
    assert (
        top_inner_products(
            quantize(empty_df), as_queries(quantize(non_empty_df)), 5
        ).collect()
        == []
    )
    assert (
        top_inner_products(
            quantize(non_empty_df), as_queries(quantize(empty_df)), 5
        ).collect()
        == []
    )
    assert (
        HnswIndex.build(empty_df, str(tmp_path / "none"))
        .search(as_queries(non_empty_df), 5)
        .collect()
        == []
    )
    assert (
        HnswIndex.build(non_empty_df, str(tmp_path / "some"))
        .search(as_queries(empty_df), 5)
        .collect()
        == []
    )


def test_nearest_neighbours_query_meets_recall_target_with_exact_distances(spark):
    vectors = dict(read_input_rows("embeddings", "vec_id", "embedding", scale="sf0.1"))
    expected = compute_expected_top_k(
        math.dist, vectors, [n for n in vectors if n % 100 == 0], 10
    )
    actual = queries.nearest_neighbours(spark, get_data_dir("sf0.1")).collect()
    assert len(actual) == len(expected)
    assert all(
        math.isclose(hit.score, math.dist(vectors[hit.query_id], vectors[hit.vec_id]))
        for hit in actual
    )
    assert len(
        {hit[::2] for hit in actual} & {hit[::2] for hit in expected}
    ) >= 0.9 * len(expected)
