"""Pipeline entry points that load reviews through the bronze, silver and gold layers."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.operators.enrichment import Enricher
from casemart.plans import bronze, gold, publication, silver
from casemart.plans.warehouse import Warehouse
from casemart.runtime import run_pipelined, run_concurrently
from casemart.sources.csv_files import CsvFolder


def build_warehouse(
    spark: SparkSession, landing_dir: str, root: str, enricher: Enricher
) -> Warehouse:
    """Build the warehouse under ``root`` from the historical CSV files in ``landing_dir``, replacing every table."""
    warehouse = Warehouse(spark, root)
    if warehouse.raw.parts():
        if CsvFolder(spark, landing_dir).files.isEmpty():
            raise FileNotFoundError(
                f"There is no file in {landing_dir}, so nothing was replaced."
            )
        # Old and new tables coexist until the build completes. An empty audit table signals this state to any load.
        warehouse.audits.replace(warehouse.audits.read().limit(0))
    bronze.replace_with_files(warehouse, landing_dir, enricher)

    def build_silver_and_gold() -> None:
        silver.rebuild_star(warehouse)
        run_concurrently(
            spark,
            lambda: silver.run_checks(warehouse, replace=True),
            lambda: gold.build(warehouse),
        )

    bronze_tasks = [
        partial(step, warehouse)
        for step in (bronze.rebuild_indexes, bronze.show_sample)
    ]
    run_concurrently(spark, build_silver_and_gold, *bronze_tasks)
    publication.republish(warehouse)
    return warehouse


def load_files(
    warehouse: Warehouse, landing_dir: str, enricher: Enricher, load_no: int = 0
) -> int | None:
    """Process the new CSV files in ``landing_dir`` as one incremental load. Run this after each upload.

    Returns the assigned load number (``load_no`` or the next available one), or None if there were no new files.
    """
    assigned_load_no = bronze.append_files(warehouse, landing_dir, enricher, load_no)
    process_pending_loads(warehouse)
    return assigned_load_no


def load_rows(
    warehouse: Warehouse,
    loads: Mapping[int, DataFrame],
    enricher: Enricher | None,
    when_searchable: Callable[[int], None] | None = None,
    rebuild_reports: Callable[[Warehouse, int], object] = gold.refresh,
) -> None:
    """Load DataFrames of reviews in ascending load order. Each load is idempotent.

    A backlog is pipelined: one load's reports are built while the next is added to the star schema and later ones
    are indexed and enriched. A failure stops only that stage and those downstream, so every load still becomes
    searchable if the star schema or the reports fail. The error is raised at the end. The ``when_searchable``
    callback receives each load's number once the load is indexed.
    """
    last_completed = max(warehouse.audits.parts(), default=-1)
    if last_completed == 0 and warehouse.audits.read().isEmpty():
        raise ValueError(
            f"The last build of {warehouse.root} was interrupted. Build it again first."
        )

    def append_load(load_no: int) -> None:
        if load_no in loads:
            bronze.append_rows(warehouse, loads[load_no], load_no, enricher)

    def index_load(load_no: int) -> None:
        bronze.refresh_indexes(warehouse, through=load_no)
        if when_searchable and load_no in loads:
            when_searchable(load_no)

    def refresh_and_publish(load_no: int) -> None:
        if load_no > last_completed:
            rebuild_reports(warehouse, load_no)
        publication.republish(warehouse)

    # Reprocess the last completed load in case a run stopped before it was indexed or published.
    pending_loads = sorted(
        {
            *loads,
            *(
                load_no
                for load_no in warehouse.raw.parts()
                if load_no >= last_completed
            ),
        }
    )
    run_pipelined(
        warehouse.spark,
        pending_loads,
        append_load,
        index_load,
        partial(silver.add_load, warehouse),
        refresh_and_publish,
    )


def process_pending_loads(warehouse: Warehouse) -> None:
    """Propagate every raw load to the indexes, the star schema, the reports and the published tables.

    This depends only on the stored tables, so it also recovers an interrupted load.
    """
    load_rows(warehouse, {}, None)


def retry_enrichment(warehouse: Warehouse, enricher: Enricher) -> list[int]:
    """Enrich the rows that are still pending, and backfill the results into the fact table and the reports.

    Returns the loads whose facts were updated. Already enriched rows are not rewritten and no surrogate key changes.
    """
    bronze.enrich_pending(warehouse, enricher)
    process_pending_loads(warehouse)
    results = warehouse.raw.read_retried().select(
        "load_no", "row_id", F.struct("sentiment", "summary").alias("result")
    )
    retried = warehouse.fact.read_pending().join(results, ["load_no", "row_id"], "left")
    latest = F.coalesce("result", F.struct("sentiment", "summary"))
    updated_loads = warehouse.fact.replace_pending(
        retried.withColumns({c: latest[c] for c in ("sentiment", "summary")})
    )
    _restate_reports(warehouse)
    return updated_loads


def roll_back_load(warehouse: Warehouse, load_no: int) -> None:
    """Remove a mistakenly uploaded load from every layer, and reprocess later rows rejected only because of it.

    The resulting facts match what the remaining loads alone would produce. Surrogate keys and enrichment results
    are preserved, and the load's file names stay recorded so that they are not ingested again. This is idempotent:
    rerunning it completes an interrupted rollback and changes nothing after a successful one.
    """
    if load_no not in warehouse.raw.parts():
        raise ValueError(f"The warehouse has no load {load_no}.")
    process_pending_loads(warehouse)
    targets = [
        warehouse.raw,
        warehouse.quarantine,
        *warehouse.indexes,
        warehouse.rejects,
        warehouse.fact,
    ]
    run_concurrently(
        warehouse.spark, *(partial(target.clear, load_no) for target in targets)
    )
    for fact_load_no in warehouse.fact.parts():
        if fact_load_no > load_no:
            silver.reprocess_rejects(warehouse, fact_load_no)
    _restate_reports(warehouse)


def _restate_reports(warehouse: Warehouse) -> None:
    """Rebuild the reports, reconcile their totals and republish after existing facts have changed."""
    if fact_loads := warehouse.fact.parts():
        gold.refresh(warehouse, fact_loads[-1])
    publication.republish(warehouse)
