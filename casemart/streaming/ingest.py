"""Stream uploads from a landing folder through the full warehouse pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from casemart.operators.enrichment import Enricher
from casemart.plans import bronze
from casemart.plans.loads import process_pending_loads
from casemart.plans.warehouse import Warehouse
from casemart.sources.folders import file_stream, literal_path
from casemart.streaming.triggers import DEFAULT_FRESHNESS, start

LANDING_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary, load_no int"


def start_ingest(
    warehouse: Warehouse,
    landing: str,
    enricher: Enricher,
    checkpoint: str,
    freshness: str | None = DEFAULT_FRESHNESS,
) -> StreamingQuery:
    """Ingest the CSV files that arrive in ``landing/load_no=N/`` as load N, in ascending order.

    The stream tracks files rather than records. They are parsed with the review schema by the batch reader, which
    splits a large file across tasks; a CSV stream would process it in a single task.

    A load's folder should appear atomically. Late-arriving files are not lost: they become a separate load with the
    next available number. A file name already ingested by any load is never loaded again.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        for load_no, folder in sorted(batch_df.distinct().collect()):
            bronze.append_files(warehouse, folder, enricher, load_no)
            bronze.refresh_indexes(warehouse)
        process_pending_loads(warehouse)

    files_df = (
        file_stream(warehouse.spark)
        .format("binaryFile")
        .schema(LANDING_SCHEMA)
        .load(literal_path(landing))
    )
    uploads_df = files_df.select(
        "load_no", F.regexp_replace("path", r"/[^/]*\z", "").alias("folder")
    )
    return start(
        uploads_df.writeStream.foreachBatch(process_batch), checkpoint, freshness
    )
