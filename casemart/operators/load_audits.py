"""Audit how a series of loads changed the warehouse. Operators take the rows of all loads, tagged with ``load_no``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casemart.model import REVIEW_FIELDS
from casemart.operators.lookup import lookup_join
from casemart.operators.ordering import top_per_group
from casemart.operators.reviews import clean_reviews, eligible_reviews, is_eligible
from casemart.runtime import create_local_df, materialize, union_all


def reconcile_loads(reviews: DataFrame) -> DataFrame:
    """Break down each load's raw row count into facts and rejects by reason, with running table totals."""
    has_id = F.col("reference_id").isNotNull()
    already_loaded = F.col("fact_load_no") < F.col("load_no")
    load_counts = (
        _count_rows_per_id_and_load(reviews)
        .groupBy("load_no")
        .agg(
            F.sum("raw_rows").alias("raw_rows"),
            F.sum("fact_rows").alias("fact_rows"),
            _sum_if(~has_id, "raw_rows").alias("null_id_rows"),
            _sum_if(already_loaded, "raw_rows").alias("already_loaded_rows"),
        )
    )
    # An unpartitioned window is safe here: there is only one row per load.
    running_window = Window.orderBy("load_no")
    return load_counts.withColumns(
        {
            "unusable_year_rows": F.expr(
                "raw_rows - fact_rows - null_id_rows - already_loaded_rows"
            ),
            "raw_total": F.sum("raw_rows").over(running_window),
            "fact_total": F.sum("fact_rows").over(running_window),
        }
    )


def trace_ids(reviews: DataFrame, pattern: str) -> DataFrame:
    """Return ``raw_rows``, ``fact_rows`` and the load that inserted the facts for each id matching ``LIKE pattern``."""
    return (
        _count_rows_per_id_and_load(reviews.filter(F.col("reference_id").like(pattern)))
        .groupBy("reference_id")
        .agg(
            F.sum("raw_rows").alias("raw_rows"),
            F.sum("fact_rows").alias("fact_rows"),
            F.min("fact_load_no").alias("fact_load_no"),
        )
    )


def ignored_amendments(reviews: DataFrame, resent_reviews: DataFrame) -> DataFrame:
    """Return field-level differences between ``resent_reviews`` and facts from earlier loads with the same id.

    Values are compared as the star schema would store them. If an id has several facts, the one with the lowest
    ``row_id`` is used.
    """
    compare_cols = REVIEW_FIELDS[1:]
    incoming_df = clean_reviews(resent_reviews.filter("reference_id IS NOT NULL"))
    latest_loads = materialize(
        incoming_df.groupBy("reference_id").agg(F.max("load_no").alias("last_sent"))
    )
    prior_df = lookup_join(
        eligible_reviews(reviews), latest_loads, ["reference_id"]
    ).filter("load_no < last_sent")
    earliest_df = top_per_group(prior_df, ["reference_id"], ["load_no", "row_id"], 1)
    stored_df = materialize(
        earliest_df.select(
            "reference_id", F.struct("load_no", *compare_cols).alias("stored")
        )
    )

    def build_comparison(field: str) -> Column:
        return F.struct(
            F.lit(field).alias("field_name"),
            F.col(f"stored.{field}").cast("string").alias("stored_value"),
            F.col(field).cast("string").alias("sent_value"),
        )

    return (
        lookup_join(incoming_df, stored_df, ["reference_id"])
        .filter("stored.load_no < load_no")
        .select(
            "load_no",
            "row_id",
            "reference_id",
            F.inline(F.array(*map(build_comparison, compare_cols))),
        )
        .filter(~F.col("stored_value").eqNullSafe(F.col("sent_value")))
    )


def restated_years(facts: DataFrame) -> DataFrame:
    """Report how each load changed the counts per determination for years already reported by earlier loads."""
    added_df = facts.groupBy("load_no", "report_year", "determination").agg(
        F.count("*").alias("added_reviews")
    )
    running_window = Window.partitionBy("report_year", "determination").orderBy(
        "load_no"
    )
    return (
        added_df.withColumn(
            "first_load_no", F.min("load_no").over(Window.partitionBy("report_year"))
        )
        .withColumn("reviews_after", F.sum("added_reviews").over(running_window))
        .filter("load_no > first_load_no")
        .withColumn("reviews_before", F.col("reviews_after") - F.col("added_reviews"))
        .select(
            "load_no",
            "report_year",
            "determination",
            "reviews_before",
            "added_reviews",
            "reviews_after",
        )
    )


def table_growth(tables: Mapping[str, DataFrame], loads: Sequence[int]) -> DataFrame:
    """Return ``added_rows`` (0 if none) and cumulative ``total_rows`` per load and stored table."""
    spark = next(iter(tables.values())).sparkSession
    tagged_dfs = [
        df.select("load_no", F.lit(name).alias("table_name"), F.lit(1).alias("n"))
        for name, df in tables.items()
    ]
    zero_counts = create_local_df(
        spark,
        [(n, name, 0) for n in loads for name in tables],
        "load_no int, table_name string, n int",
    )
    counts = (
        union_all([*tagged_dfs, zero_counts])
        .groupBy("load_no", "table_name")
        .agg(F.sum("n").alias("added_rows"))
    )
    return counts.withColumn(
        "total_rows",
        F.sum("added_rows").over(Window.partitionBy("table_name").orderBy("load_no")),
    )


def _count_rows_per_id_and_load(reviews: DataFrame) -> DataFrame:
    """Count raw and fact rows per id and load. Aggregating first limits even a hot id's window to one row per load."""
    counts = reviews.groupBy("reference_id", "load_no").agg(
        F.count("*").alias("raw_rows"), F.count_if(is_eligible()).alias("eligible_rows")
    )
    fact_load = F.min(F.when(F.col("eligible_rows") > 0, F.col("load_no"))).over(
        Window.partitionBy("reference_id")
    )
    fact_rows = F.when(
        F.col("load_no") == F.col("fact_load_no"), F.col("eligible_rows")
    ).otherwise(0)
    return counts.withColumn("fact_load_no", fact_load).withColumn(
        "fact_rows", fact_rows
    )


def _sum_if(condition: Column, column: str) -> Column:
    return F.sum(F.when(condition, F.col(column)).otherwise(0))
