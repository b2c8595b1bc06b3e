"""Shared inputs and setup helpers for the built-in jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.operators.enrichment import WordList
from casemart.operators.reviews import eligible_reviews
from casemart.plans.warehouse import Warehouse
from casemart.runtime import scratch_path, repartition_if_small
from casemart.search.batch import SAVED_FILTERS, SearchBatch
from casemart.sources.datasets import HISTORY_LOAD, read_dataset, read_history
from casemart.sources.tables import Table
from casemart.sources.uploads import write_uploads


def new_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared scratch folder."""
    return Warehouse(spark, scratch_path(spark, "warehouse"))


class LoadLog(Table):
    """A new table in the shared scratch folder for a job's per-load results, read with ``load_no`` first."""

    def __init__(self, spark: SparkSession, schema: str):
        super().__init__(spark, scratch_path(spark, "load-log"), schema, "load_no")

    def read(self, through: int | None = None) -> DataFrame:
        return super().read(through).select("load_no", *self.schema.names[:-1])


def create_lexicon_enricher(spark: SparkSession, sf_dir: str) -> WordList:
    """Create an enricher from the supplied sentiment lexicon."""
    return WordList(read_dataset(spark, sf_dir, "sentiment_lexicon"))


def saved_searches(spark: SparkSession, sf_dir: str) -> SearchBatch:
    """Read the analysts' saved searches with their filters."""
    return SearchBatch(read_dataset(spark, sf_dir, "saved_searches"), SAVED_FILTERS)


def historical_facts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the cleaned, denormalized facts of the historical extract."""
    return eligible_reviews(read_history(spark, sf_dir))


def scored_facts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the historical facts with a lexicon-based ``sentiment`` score."""
    return create_lexicon_enricher(spark, sf_dir).score(
        repartition_if_small(historical_facts(spark, sf_dir), "row_id")
    )


def land_history(spark: SparkSession, sf_dir: str) -> str:
    """Write the historical extract's staged files to a new landing folder and return its path."""
    landing_dir = scratch_path(spark, "landing")
    write_uploads(
        read_dataset(spark, sf_dir, "staged_files").filter(
            F.col("load_no") == HISTORY_LOAD
        ),
        landing_dir,
    )
    return landing_dir
