"""Change tracking for reviews across loads. The operators take the rows of all loads, with a ``load_no`` column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casemart.functions.hashing import digest
from casemart.model import DESCRIPTIVE_FIELDS
from casemart.operators.lookup import lookup_join
from casemart.operators.ordering import top_per_group
from casemart.operators.reviews import eligible_reviews
from casemart.runtime import materialize


def value_drift(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Measure each field's distribution drift in every load after the first, relative to all prior loads.

    ``drift`` is the total variation distance: the fraction of the load's rows that would have to change value to match
    the prior distribution. ``top_gainer`` is the value whose share increased most, by ``top_gain``; ties go to the
    smallest value. ``new_values`` counts the values unseen in prior loads, and ``new_value_rows`` counts their rows.
    Null is treated as a regular value.
    """
    string_df = df.select("load_no", *(F.col(field).cast("string") for field in fields))
    unpivoted_df = string_df.unpivot("load_no", None, "field_name", "value")
    value_counts = materialize(
        unpivoted_df.groupBy("field_name", "value", "load_no").agg(
            F.count("*").alias("held")
        )
    )
    load_totals = value_counts.groupBy("field_name", "load_no").agg(
        F.sum("held").alias("num_rows")
    )
    load_totals = load_totals.withColumn(
        "rows_before", _sum_over_prior_loads("num_rows", "field_name")
    ).filter("rows_before > 0")
    value_counts = value_counts.withColumn(
        "held_before", _sum_over_prior_loads("held", "field_name", "value")
    )

    # Total gains in share equal total losses, so values absent from a load need no rows.
    gain = F.expr("held / num_rows - held_before / rows_before")
    is_new = F.col("held_before") == 0
    return (
        lookup_join(
            value_counts,
            materialize(load_totals),
            ["field_name", "load_no"],
            spread_by="value",
        )
        .groupBy("load_no", "field_name", "num_rows")
        .agg(
            F.count_if(is_new).alias("new_values"),
            F.sum(F.when(is_new, F.col("held")).otherwise(0)).alias("new_value_rows"),
            F.sum(F.greatest(gain, F.lit(0.0))).alias("drift"),
            F.min(F.struct(-gain, "value"))["value"].alias("top_gainer"),
            F.max(gain).alias("top_gain"),
        )
    )


def review_versions(reviews: DataFrame) -> DataFrame:
    """Build the SCD Type 2 version history of every review with an ID and a valid year.

    A version is valid from ``valid_from_load`` (inclusive) to ``valid_until_load`` (exclusive; null if current).
    Each load is deduplicated by keeping a review's highest ``row_id``. A resent review creates a version, listing its
    ``changed_fields``, only if a cleaned value changed. Findings are compared by digest to avoid shuffling the text.
    """
    tracked_cols = ["report_year", *DESCRIPTIVE_FIELDS]
    findings_digest = F.struct(*digest(F.isnull("findings"), "findings")).alias(
        "findings"
    )
    projected_df = eligible_reviews(reviews).select(
        "reference_id", "load_no", "row_id", *tracked_cols, findings_digest
    )
    deduplicated_df = top_per_group(
        projected_df, ["reference_id", "load_no"], [F.desc("row_id")], 1
    )

    # Each window partition has at most one row per load, so frequent IDs do not cause skew.
    version_window = Window.partitionBy("reference_id").orderBy("load_no")
    change_exprs = (
        F.when(~F.lag(field).over(version_window).eqNullSafe(F.col(field)), field)
        for field in [*tracked_cols, "findings"]
    )
    changed_fields = F.when(
        F.row_number().over(version_window) > 1, F.concat_ws(",", *change_exprs)
    )
    return (
        deduplicated_df.withColumn("changed_fields", changed_fields)
        .filter("changed_fields IS DISTINCT FROM ''")
        .select(
            "reference_id",
            F.row_number().over(version_window).alias("version_no"),
            F.col("load_no").alias("valid_from_load"),
            F.lead("load_no").over(version_window).alias("valid_until_load"),
            "changed_fields",
            "row_id",
            *tracked_cols,
        )
    )


def _sum_over_prior_loads(count_col: str, *partition_cols: str) -> Column:
    return F.sum(count_col).over(
        Window.partitionBy(*partition_cols).orderBy("load_no")
    ) - F.col(count_col)
