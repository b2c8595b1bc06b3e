"""Analyze the outcomes of denial reviews by year, clinical area, patient group and terms in the findings.

Each operator takes cleaned reviews and aggregates first, so windows and joins run on groups, not individual reviews.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casemart.functions.periods import year_periods
from casemart.functions.text import tokens
from casemart.model import DIAGNOSIS, PATIENT, TREATMENT
from casemart.operators.lookup import lookup_join
from casemart.operators.ordering import SCORE_DECIMALS, top_per_group
from casemart.operators.reviews import filter_decided_reviews, is_overturned
from casemart.runtime import materialize, repartition_if_small


def overturn_rates(facts: DataFrame, *keys: str) -> DataFrame:
    """Compute ``num_decided``, ``num_overturned`` and ``overturn_rate``, grouped by ``keys``."""
    counts = (
        filter_decided_reviews(facts)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("num_decided"),
            F.count_if("overturned").alias("num_overturned"),
        )
    )
    return counts.withColumn(
        "overturn_rate", F.col("num_overturned") / F.col("num_decided")
    )


def overturn_trend(facts: DataFrame, group_col: str = "review_type") -> DataFrame:
    """Compute yearly overturn rates per ``group_col``, with the ``rate_change`` from the previous calendar year."""
    prior_year_window = (
        Window.partitionBy(group_col).orderBy("report_year").rangeBetween(-1, -1)
    )
    rate_change = F.col("overturn_rate") - F.max("overturn_rate").over(
        prior_year_window
    )
    return overturn_rates(facts, group_col, "report_year").withColumn(
        "rate_change", rate_change
    )


def overturn_hotspots(facts: DataFrame, limit: int = 10) -> DataFrame:
    """Return each year's diagnosis and treatment category pairs with the most overturned denials."""
    keys = ["diagnosis_category", "treatment_category"]
    rates = overturn_rates(facts, "report_year", *keys).filter("num_overturned > 0")
    ranked_df = top_per_group(
        rates, ["report_year"], [F.desc("num_overturned"), *keys], limit, "hotspot_rank"
    )
    return ranked_df.select(
        "report_year",
        "hotspot_rank",
        *keys,
        "num_decided",
        "num_overturned",
        "overturn_rate",
    )


def demographic_disparity(facts: DataFrame) -> DataFrame:
    """Compare each patient group's overturned denials with the number expected from its years and diagnoses.

    This is indirect standardization: a ``disparity_ratio`` of 1 means that the group matches the overall overturn
    rate for the same case mix.
    """
    stratum_cols = ["report_year", "diagnosis_category"]
    stratum_window = Window.partitionBy(*stratum_cols)
    stratum_rate = F.sum("num_overturned").over(stratum_window) / F.sum(
        "num_decided"
    ).over(stratum_window)
    return (
        overturn_rates(facts, *stratum_cols, *PATIENT.natural_key)
        .withColumn("expected_overturned", F.col("num_decided") * stratum_rate)
        .groupBy(*PATIENT.natural_key)
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("num_decided", "num_overturned", "expected_overturned")
            ]
        )
        .withColumn(
            "disparity_ratio", F.try_divide("num_overturned", "expected_overturned")
        )
    )


def masked_outcome_counts(
    facts: DataFrame, *keys: str, min_count: int = 11
) -> DataFrame:
    """Count reviews per ``keys`` and determination, with a ``group_reviews`` total, suppressing small cells as null.

    A count below ``min_count`` could identify a patient. If a group's suppressed counts sum to less than that, its next
    smallest is suppressed too (complementary suppression), so subtracting from the total reveals no small count. Other
    tables built from the same facts may still reveal one, and a combination without reviews has no row.
    """
    cells = facts.groupBy(*keys, "determination").agg(F.count("*").alias("reviews"))
    group_window = Window.partitionBy(*keys)
    cell_count = F.col("reviews")
    total = F.sum(cell_count).over(group_window)
    preceding_total = (
        F.sum(cell_count).over(group_window.orderBy(cell_count, "determination"))
        - cell_count
    )
    is_suppressed = (cell_count < min_count) | preceding_total.between(1, min_count - 1)
    return cells.select(
        *keys,
        "determination",
        F.when(~is_suppressed, cell_count).alias("num_reviews"),
        F.when(total >= min_count, total).alias("group_reviews"),
    )


def period_rollup(facts: DataFrame) -> DataFrame:
    """Roll up each determination's review count and ``share`` by four-year bin, decade and all time."""
    periods = year_periods("report_year")
    grains = {
        "four_year_bin": periods["four_year_bin"],
        "decade": periods["decade"],
        "all": F.lit("all"),
    }
    labels = [
        F.struct(F.lit(grain).alias("grain"), period.cast("string").alias("period"))
        for grain, period in grains.items()
    ]
    period_total = F.sum("num_reviews").over(Window.partitionBy("grain", "period"))
    return (
        facts.groupBy("report_year", "determination")
        .count()
        .select(F.inline(F.array(*labels)), "determination", "count")
        .groupBy("grain", "period", "determination")
        .agg(F.sum("count").alias("num_reviews"))
        .withColumn("share", F.col("num_reviews") / period_total)
    )


def clinical_drilldown(facts: DataFrame) -> DataFrame:
    """Roll up counts at each hierarchy ``depth``, from the grand total through diagnosis to treatment sub-category."""
    hierarchy = [*DIAGNOSIS.natural_key, *TREATMENT.natural_key]
    measures = ["num_reviews", "num_overturned"]
    leaf_counts = facts.groupBy(*hierarchy).agg(
        F.count("*").alias("num_reviews"),
        F.count_if(is_overturned()).alias("num_overturned"),
    )
    depth = len(hierarchy) - F.bit_count(F.grouping_id())
    levels = leaf_counts.rollup(*hierarchy).agg(
        depth.alias("depth"), *[F.sum(name).alias(name) for name in measures]
    )
    return levels.select("depth", *hierarchy, *measures)


def outcome_terms(
    reviews: DataFrame,
    group_col: str = "diagnosis_category",
    limit: int = 10,
    min_reviews: int = 10,
) -> DataFrame:
    """Rank the terms most associated with overturned rather than upheld findings, per ``group_col``.

    ``log_odds`` is the log odds ratio of a finding containing the term, with 0.5 added to each cell of the 2x2
    contingency table to keep it finite. Terms in fewer than ``min_reviews`` findings are not ranked.
    """
    texts = (
        filter_decided_reviews(reviews)
        .filter("findings IS NOT NULL")
        .select(group_col, "overturned", "findings")
    )
    num_overturned = F.count_if("overturned")
    num_upheld = F.count_if(~F.col("overturned"))
    totals = materialize(
        texts.groupBy(group_col).agg(
            num_overturned.alias("all_overturned"), num_upheld.alias("all_upheld")
        )
    )
    counts = (
        repartition_if_small(texts)
        .select(
            group_col,
            "overturned",
            F.explode(F.array_distinct(tokens("findings"))).alias("term"),
        )
        .groupBy(group_col, "term")
        .agg(num_overturned.alias("overturned_rows"), num_upheld.alias("upheld_rows"))
        .filter(F.col("overturned_rows") + F.col("upheld_rows") >= min_reviews)
    )
    log_odds = F.expr(
        "ln((overturned_rows + 0.5D) * (all_upheld - upheld_rows + 0.5D)"
        " / ((all_overturned - overturned_rows + 0.5D) * (upheld_rows + 0.5D)))"
    )
    scored_df = lookup_join(counts, totals, [group_col], spread_by="term").withColumn(
        "log_odds", F.round(log_odds, SCORE_DECIMALS)
    )
    ranked_df = top_per_group(
        scored_df, [group_col], [F.desc("log_odds"), "term"], limit, "term_rank"
    )
    return ranked_df.select(
        group_col, "term_rank", "term", "overturned_rows", "upheld_rows", "log_odds"
    )
