"""Row-level processing of a review stream: enrichment, alerting and indexing."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from casemart.operators.enrichment import (
    Enricher,
    enrich_missing,
    ensure_enrichment_columns,
)
from casemart.runtime import create_local_df, scratch_scope, repartition_if_small
from casemart.search.batch import SearchBatch
from casemart.search.index import SearchIndex
from casemart.sources.tables import Table
from casemart.streaming.triggers import DEFAULT_FRESHNESS, start


class StreamedTable:
    """A table at ``path`` that applies ``transform`` to each micro-batch of ``reviews`` and appends it exactly once."""

    def __init__(
        self,
        reviews: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        schema: str,
        path: str,
    ):
        self._reviews = reviews
        self._transform = transform
        self._table = Table(reviews.sparkSession, f"{path}/rows", schema, "batch_no")
        self._checkpoint = f"{path}/checkpoint"

    def start(self, freshness: str | None = DEFAULT_FRESHNESS) -> StreamingQuery:
        """Start the streaming query, resuming from the checkpoint if one exists."""
        return start(
            self._reviews.writeStream.foreachBatch(self._append),
            self._checkpoint,
            freshness,
        )

    def read(self) -> DataFrame:
        """Read the rows from all committed batches."""
        return self._table.read().drop("batch_no")

    def _append(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self._table.reaches(batch_id):
            with scratch_scope(batch_df.sparkSession):
                self._table.put(
                    self._transform(repartition_if_small(batch_df, "row_id")), batch_id
                )
            self._table.pack()


def enriched_reviews(
    reviews: DataFrame, enricher: Enricher, path: str
) -> StreamedTable:
    """Return a streaming table of reviews enriched with sentiment and summary."""
    schema = ensure_enrichment_columns(reviews).schema.toDDL()
    return StreamedTable(
        reviews, lambda batch_df: enrich_missing(batch_df, enricher), schema, path
    )


def search_alerts(
    reviews: DataFrame, searches: SearchBatch, path: str
) -> StreamedTable:
    """Return a streaming table with one alert per matching (review, search) pair."""
    schema = "search_id bigint, row_id bigint, reference_id string, matched_terms int"
    projected_df = reviews.select(
        "row_id", "reference_id", *searches.filters, "findings"
    )
    return StreamedTable(projected_df, searches.matches, schema, path)


def start_index_refresh(
    reviews: DataFrame,
    index: SearchIndex,
    checkpoint: str,
    freshness: str | None = DEFAULT_FRESHNESS,
) -> StreamingQuery:
    """Add incoming reviews to an existing ``index`` within ``freshness``. The stream must be its only writer.

    Segment numbers are derived from batch ids, so a batch replayed after a restart is not indexed twice.
    """
    if not index.segments():
        raise ValueError("Build the index before streaming into it.")
    # Store the stream's first segment number with the checkpoint so that it is stable across restarts.
    origin_table = Table(index.spark, f"{checkpoint}/origin", "first_segment int")
    if not origin_table.parts():
        origin_table.replace(
            create_local_df(
                index.spark, [(index.segments()[-1] + 1,)], origin_table.schema
            )
        )
    (first_segment,) = origin_table.read().first()

    projected_df = reviews.select("row_id", *index.attributes, index.text)
    writer = projected_df.writeStream.foreachBatch(
        lambda df, batch_id: index.add(df, first_segment + batch_id)
    )
    return start(writer, checkpoint, freshness)
