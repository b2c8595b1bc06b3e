"""Outcome reports: review counts and mean sentiment per group of facts.

Reports are computed from *partial aggregates*, the counts and sums behind the two measures. Unlike means, these are
additive, so they can be computed in stages: before a join, or incrementally per load.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemart.model import Report
from casemart.operators.star import Members, join_dimensions
from casemart.runtime import fits_broadcast, materialize, union_all

PARTIAL_AGGREGATE_TYPES = {
    "num_reviews": "bigint",
    "num_scored": "bigint",
    "sentiment_sum": "double",
}

# Means are rounded to this many decimals, so floating-point summation order does not affect a report.
MEAN_DECIMALS = 12


class ReportTotals(NamedTuple):
    """A report's row count and total review count. ``reviews`` is None for an empty report."""

    rows: int
    reviews: int | None


def aggregate_facts(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute partial aggregates of the facts, grouped by ``keys``."""
    return facts.groupBy(*keys).agg(*_partial_aggregate_exprs())


def with_measures(partial_aggregates: DataFrame) -> DataFrame:
    """Finalize partial aggregates into ``num_reviews`` (all facts) and ``avg_sentiment`` (scored facts only)."""
    mean = F.round(F.try_divide("sentiment_sum", "num_scored"), MEAN_DECIMALS)
    return partial_aggregates.withColumn("avg_sentiment", mean).drop(
        "num_scored", "sentiment_sum"
    )


def outcome_report(facts: DataFrame, report: Report) -> DataFrame:
    """Build one report from facts that already contain its grouping keys."""
    return with_measures(aggregate_facts(facts, report.keys))


def star_reports(
    facts: DataFrame, members: Members, reports: Sequence[Report]
) -> DataFrame:
    """Build several reports in one pass over the fact table, labelled by ``report``. Unused grouping keys are null."""
    columns = list(dict.fromkeys(key for report in reports for key in report.keys))
    agg_exprs = _partial_aggregate_exprs()
    if not all(map(fits_broadcast, members.values())):
        # The join will shuffle, so pre-aggregate the facts to one row per combination of dimension keys.
        keys = [dimension.key for dimension in members]
        facts = materialize(aggregate_facts(facts, keys)).withColumn(
            "row_id", F.xxhash64(*keys)
        )
        agg_exprs = [F.sum(name).alias(name) for name in PARTIAL_AGGREGATE_TYPES]

    def grouping_id(report: Report) -> int:
        return sum(
            1 << bit
            for bit, column in enumerate(reversed(columns))
            if column not in report.keys
        )

    report_name = F.coalesce(
        *[
            F.when(F.grouping_id() == grouping_id(report), report.name)
            for report in reports
        ]
    )
    groups = join_dimensions(facts, members, columns).groupingSets(
        [list(report.keys) for report in reports], *columns
    )
    return with_measures(groups.agg(report_name.alias("report"), *agg_exprs))


def stack_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union the named reports into one DataFrame, labelled by ``report``."""
    return union_all(
        df.select(F.lit(name).alias("report"), "*") for name, df in reports.items()
    )


def report_totals(
    stacked_df: DataFrame, reports: Sequence[Report]
) -> dict[str, ReportTotals]:
    """Return the totals of each report in ``stacked_df``, keyed by report name."""
    rows = (
        stacked_df.groupBy("report").agg(F.count("*"), F.sum("num_reviews")).collect()
    )
    return {report.name: ReportTotals(0, None) for report in reports} | {
        name: ReportTotals(*totals) for name, *totals in rows
    }


def _partial_aggregate_exprs() -> list[Column]:
    return [
        F.count("*").alias("num_reviews"),
        F.count("sentiment").alias("num_scored"),
        F.coalesce(F.sum("sentiment"), F.lit(0.0)).alias("sentiment_sum"),
    ]
