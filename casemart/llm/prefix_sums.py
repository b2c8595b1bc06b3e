"""Running totals within groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casemart.runtime import materialize


def prefix_sums(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the exclusive prefix sum of the integer ``value_col`` within each non-null ``group_col``.

    Rows are range-partitioned across all tasks. Each result is the sum of the preceding rows in the same partition
    plus the totals of the preceding partitions. Materializing fixes the partition boundaries, which Spark would
    otherwise resample for every action.
    """
    partitioned_df = materialize(
        df.repartitionByRange(group_col, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    partition_totals = partitioned_df.groupBy(group_col, "_range").agg(
        F.sum(value_col).alias("_total")
    )
    cumulative_total = F.sum("_total").over(
        Window.partitionBy(group_col).orderBy("_range")
    )
    partition_offsets = partition_totals.select(
        group_col, "_range", (cumulative_total - F.col("_total")).alias("_base")
    )

    preceding_window = (
        Window.partitionBy(group_col, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_total = F.col("_base") + F.coalesce(
        F.sum(value_col).over(preceding_window), F.lit(0)
    )
    return (
        partitioned_df.join(partition_offsets, [group_col, "_range"])
        .withColumn(output_col, running_total)
        .drop("_range", "_base")
    )


def add_group_row_index(
    df: DataFrame, group_col: str, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a zero-based row index per ``group_col``. Large groups are split across tasks if ``order_by`` has no ties."""
    return prefix_sums(
        df.withColumn("_one", F.lit(1)), group_col, order_by, "_one", output_col
    ).drop("_one")
