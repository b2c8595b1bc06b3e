"""Scatter-gather search: run bounded blocks of queries against every shard of an index and merge the results."""

from __future__ import annotations

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemart.operators.ordering import top_per_group
from casemart.runtime import materialize

QUERIES_PER_BLOCK = 8192


def all_finite(vector: Column) -> Column:
    """Check that all array elements are finite. A null array or element yields null, so filters drop the row."""
    return F.forall(vector, lambda component: F.abs(component) < math.inf)


def assign_hash_shards(
    df: DataFrame, key_column: str, shard_size: int, shard_column: str
) -> tuple[DataFrame, int]:
    """Hash ``key_column`` into shards of about ``shard_size`` rows. Return ``df`` with shard ids, and the shard count."""
    shard_count = max(1, math.ceil(df.count() / shard_size))
    return (
        df.withColumn(
            shard_column, F.pmod(F.xxhash64(key_column), F.lit(shard_count)).cast("int")
        ),
        shard_count,
    )


def search_shards(
    index: DataFrame,
    shard_count: int,
    queries: DataFrame,
    search_fn: Callable[[pa.Table, pa.Table], pa.Table],
    score_type: str,
    block_size: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Run ``search_fn(shard, block)`` on every shard and query block, returning ``query_id``, ``vec_id``, ``score``."""
    queries, block_count = assign_hash_shards(
        materialize(queries.distinct()), "query_id", block_size, "block"
    )
    replicated_index = index.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(block_count - 1)))
    )
    replicated_queries = queries.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(shard_count - 1)))
    )
    cogrouped = replicated_index.groupBy("shard", "block").cogroup(
        replicated_queries.groupBy("shard", "block")
    )
    return cogrouped.applyInArrow(
        search_fn, f"query_id bigint, vec_id bigint, score {score_type}"
    )


def merge_hits(hits: DataFrame, order_by: Column, k: int) -> DataFrame:
    """Return the ranked top ``k`` hits per query, with ties going to the lower id. Tasks take a local top ``k`` first."""
    return top_per_group(hits, ["query_id"], [order_by, "vec_id"], k).select(
        "query_id", "rank", "vec_id", "score"
    )


def to_hit_table(
    hits: list[tuple[int, int, float]], score_type: pa.DataType
) -> pa.Table:
    """Build a shard's result table from ``(query_id, vec_id, score)`` tuples."""
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": score_type}
    )
    return (
        pa.table([list(column) for column in zip(*hits)], schema=schema)
        if hits
        else schema.empty_table()
    )
