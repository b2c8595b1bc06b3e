"""Start streaming queries with a trigger and a checkpoint location."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# Default trigger interval, which is roughly how far a stream's output can lag behind its input.
DEFAULT_FRESHNESS = "1 minute"


def start(
    writer: DataStreamWriter, checkpoint_location: str, freshness: str | None
) -> StreamingQuery:
    """Start the query with ``freshness`` as its trigger interval. If None, process all available data and stop."""
    trigger = {"processingTime": freshness} if freshness else {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint_location)
        .trigger(**trigger)
        .start()
    )
