"""Approximate aggregations using data sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casemart.model import YEAR_DETERMINATION
from casemart.operators import sketches
from casemart.queries.inputs import scored_facts
from casemart.runtime import scratch_path, repartition_if_small
from casemart.sources.datasets import read_history, read_loads
from casemart.sources.tables import Table


def approx_id_uniqueness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the cumulative distinct ID count after each load from one stored sketch per load."""
    sketch_table = Table(
        spark,
        scratch_path(spark, "id-summaries"),
        "num_records bigint, ids binary",
        "load_no",
    )
    for load_no, load_df in read_loads(spark, sf_dir).items():
        sketch_table.put(sketches.build_id_sketch(load_df), load_no)
    return sketches.estimate_cumulative_distinct_ids(
        sketch_table.read().filter("num_records > 0")
    )


def approx_sentiment_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate sentiment quantiles per year and determination to show the spread that report averages hide."""
    quantiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    return sketches.sentiment_quantiles(
        scored_facts(spark, sf_dir), YEAR_DETERMINATION.keys, quantiles
    )


def approx_search_suggestions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the most frequent bigrams in the findings for use as search suggestions."""
    return sketches.frequent_phrases(
        repartition_if_small(read_history(spark, sf_dir), "row_id")
    )
