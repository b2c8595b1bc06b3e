"""Number and rank rows without sorting a whole table or group in one task."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import groupby
from operator import itemgetter
from typing import Any

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from casemart.runtime import checkpoint

# Scores that agree to this many decimals are ties, so floating-point summation order cannot change a ranking.
SCORE_DECIMALS = 9

# monotonically_increasing_id() stores the row number in this many low bits, and the partition id above them.
_ROW_BITS = 33


def number_rows_by_group(
    df: DataFrame, group_col: str, order_by: Sequence[str], output_col: str = "row_no"
) -> dict[Any, DataFrame]:
    """Return one DataFrame per value of the low-cardinality ``group_col``, numbered from 1 in ``order_by`` order.

    Rows are range-partitioned, sorted and numbered within each partition. Only per-partition counts and first ids
    are collected, to compute offsets that make the numbers consecutive. The checkpoint fixes the partition
    boundaries, which Spark would otherwise resample for every action.
    """
    sorted_df = checkpoint(
        df.orderBy(group_col, *order_by).withColumn(
            "_id", F.monotonically_increasing_id()
        )
    )
    partition_id = F.shiftright("_id", _ROW_BITS)
    stats = sorted_df.groupBy(group_col, partition_id).agg(
        F.min("_id").alias("first_id"), F.count("*").alias("size")
    )

    numbered_dfs = {}
    for value, group_stats in groupby(
        sorted(stats.collect(), key=itemgetter("first_id")), itemgetter(group_col)
    ):
        group_df = sorted_df.filter(F.col(group_col).eqNullSafe(value))
        numbered_dfs[value] = group_df.withColumn(
            output_col, F.col("_id") + _partition_offset(group_stats, partition_id)
        ).drop("_id")
    return numbered_dfs


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_col: str = "row_no"
) -> DataFrame:
    """Number rows consecutively from 1 in ascending ``order_by`` order. Strings sort by code point."""
    groups = number_rows_by_group(
        df.withColumn("_all", F.lit(True)), "_all", order_by, output_col
    )
    return (
        groups[True].drop("_all")
        if groups
        else df.limit(0).withColumn(output_col, F.lit(None).cast("bigint"))
    )


def ranking_order(score_col: str, *tie_breakers: str) -> list[Column]:
    """Return the sort expressions for a ranking: score descending, then ``tie_breakers`` ascending."""
    return [F.round(score_col, SCORE_DECIMALS).desc(), *map(F.col, tie_breakers)]


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with their 1-based rank in ``rank_col``.

    Each task keeps only its local top rows before the shuffle, so no task receives all of a large group. Spark does
    this automatically for small limits; above its threshold, groups are first ranked within salt buckets.
    """
    conf = df.sparkSession.conf
    if limit > int(conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        salt = F.pmod(
            F.xxhash64(*df.columns),
            F.lit(int(conf.get("spark.sql.shuffle.partitions"))),
        )
        df = _filter_top_ranked(df, [*group_cols, salt], order_by, limit, rank_col)
    return _filter_top_ranked(df, group_cols, order_by, limit, rank_col)


def _partition_offset(partition_stats: Iterable[Row], partition_id: Column) -> Column:
    """Return the per-partition offset that turns a group's ids into consecutive row numbers starting at 1."""
    offsets, next_number = {}, 1
    for stats in partition_stats:
        offsets[stats.first_id >> _ROW_BITS] = next_number - stats.first_id
        next_number += stats.size
    offsets_sql = ", ".join(f"{offsets.get(i, 0)}L" for i in range(max(offsets) + 1))
    return F.expr(f"array({offsets_sql})")[partition_id.cast("int")]


def _filter_top_ranked(
    df: DataFrame,
    group_cols: Sequence[Column | str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)
