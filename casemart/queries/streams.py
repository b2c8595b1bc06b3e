"""Streaming jobs that process all available input and return their persisted output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casemart.model import REVIEW_FIELDS
from casemart.queries.inputs import (
    new_warehouse,
    saved_searches,
    create_lexicon_enricher,
)
from casemart.queries.searches import history_index
from casemart.runtime import scratch_path
from casemart.sources.datasets import (
    read_dataset,
    read_history,
    split_loads,
    stream_dataset,
)
from casemart.sources.uploads import write_uploads
from casemart.streaming.ingest import start_ingest
from casemart.streaming.reviews import (
    enriched_reviews,
    search_alerts,
    start_index_refresh,
)
from casemart.streaming.totals import ArrivalMonitor, LiveOutcomeCounts


def stream_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest each upload into the warehouse, restarting the stream between uploads, and return the facts."""
    warehouse = new_warehouse(spark)
    landing_dir = scratch_path(spark, "landing")
    enricher = create_lexicon_enricher(spark, sf_dir)
    checkpoint_dir = scratch_path(spark, "checkpoint")
    for load_no, upload in split_loads(
        read_dataset(spark, sf_dir, "staged_files")
    ).items():
        write_uploads(upload, f"{landing_dir}/load_no={load_no}")
        start_ingest(
            warehouse, landing_dir, enricher, checkpoint_dir, freshness=None
        ).awaitTermination()
    return warehouse.star("load_no", "file_name", *REVIEW_FIELDS)


def search_index_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the delta reviews into the historical search index and return its vocabulary."""
    index = history_index(spark, sf_dir)
    checkpoint_dir = scratch_path(spark, "checkpoint")
    start_index_refresh(
        _read_delta_stream(spark, sf_dir), index, checkpoint_dir, freshness=None
    ).awaitTermination()
    return index.vocabulary()


def stream_enrich(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enrich the delta reviews as they arrive."""
    enriched = enriched_reviews(
        _read_delta_stream(spark, sf_dir),
        create_lexicon_enricher(spark, sf_dir),
        scratch_path(spark, "enriched"),
    )
    enriched.start(freshness=None).awaitTermination()
    return enriched.read().select(
        "row_id", "load_no", "reference_id", "sentiment", "summary"
    )


def stream_search_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Emit an alert whenever an incoming delta review matches a saved search."""
    alerts = search_alerts(
        _read_delta_stream(spark, sf_dir),
        saved_searches(spark, sf_dir),
        scratch_path(spark, "alerts"),
    )
    alerts.start(freshness=None).awaitTermination()
    return alerts.read()


def stream_gold_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Seed yearly outcome counts from the historical extract and update them incrementally from the delta reviews."""
    counts = LiveOutcomeCounts(spark, scratch_path(spark, "live-counts"))
    counts.seed(read_history(spark, sf_dir))
    counts.start(_read_delta_stream(spark, sf_dir), freshness=None).awaitTermination()
    return counts.read()


def stream_arrival_monitor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count incoming delta rows and their data quality issues per hour."""
    monitor = ArrivalMonitor(spark, scratch_path(spark, "arrivals"))
    monitor.start(_read_delta_stream(spark, sf_dir), freshness=None).awaitTermination()
    return monitor.read()


def _read_delta_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    return stream_dataset(spark, sf_dir, "review_deltas")
