"""Bronze layer: raw review ingestion, enrichment and search indexing.

The ingestion functions take an optional enricher. If one is given, rows are enriched before they are written to the
raw table, so their text is written only once. Otherwise they are stored as pending for :func:`enrich_pending`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemart.operators.enrichment import Enricher, enrich_missing
from casemart.operators.lookup import lookup_join
from casemart.plans.warehouse import Warehouse
from casemart.runtime import run_concurrently, scratch_scope, show, repartition_if_small
from casemart.search.segments import SegmentedIndex
from casemart.sources.csv_files import CsvFolder
from casemart.sources.enriched_tables import EnrichedTable, is_pending


def build(warehouse: Warehouse, landing_dir: str, enricher: Enricher) -> None:
    """Create or replace the bronze layer from the CSV files in ``landing_dir``."""
    replace_with_files(warehouse, landing_dir, enricher)
    run_concurrently(
        warehouse.spark,
        lambda: rebuild_indexes(warehouse),
        lambda: show_sample(warehouse),
    )


def replace_with_files(
    warehouse: Warehouse, landing_dir: str, enricher: Enricher | None = None
) -> None:
    """Overwrite the raw table with the CSV files in ``landing_dir`` as load 0."""
    source = CsvFolder(warehouse.spark, landing_dir)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.files.replace(source.files),
        lambda: _write_records(warehouse, source, 0, enricher, replace=True),
    )


def append_files(
    warehouse: Warehouse,
    landing_dir: str,
    enricher: Enricher | None = None,
    load_no: int = 0,
) -> int | None:
    """Append the new CSV files in ``landing_dir`` as a single load. Files are tracked by name.

    Returns the assigned load number (the greater of ``load_no`` and the next available number), or None if there
    are no new files. A load first claims its files by recording their names. If it is interrupted after that, the
    next call resumes it with exactly those files before ingesting new ones.
    """
    source = CsvFolder(warehouse.spark, landing_dir)
    claimed_loads = warehouse.files.parts()
    new_files = source.files.join(warehouse.files.read(), "file_name", "left_anti")
    can_start_load = not claimed_loads or _complete_claimed_load(
        warehouse, source, claimed_loads[-1], enricher
    )
    if new_files.isEmpty():
        return None
    if not can_start_load:
        (example,) = (
            warehouse.files.read_part(claimed_loads[-1]).agg(F.min("file_name")).first()
        )
        raise FileNotFoundError(
            f"Load {claimed_loads[-1]} must be finished first, from its files such as {example}."
        )

    load_no = max([load_no, *(n + 1 for n in [*claimed_loads, *warehouse.raw.parts()])])
    warehouse.files.put(new_files, load_no)
    _write_records(warehouse, source, load_no, enricher)
    return load_no


def append_rows(
    warehouse: Warehouse, df: DataFrame, load_no: int, enricher: Enricher | None = None
) -> None:
    """Append reviews that already have a ``row_id`` as load ``load_no``. No-op if the load already exists."""
    existing_loads = warehouse.raw.parts()
    if load_no in existing_loads:
        return
    if existing_loads and load_no < existing_loads[-1]:
        raise ValueError(
            f"Load {load_no} comes too late: the warehouse has reached load {existing_loads[-1]}."
        )
    if incomplete_loads := set(warehouse.files.parts()) - set(existing_loads):
        raise ValueError(
            f"Load {min(incomplete_loads)} must be finished first, from its files."
        )
    with scratch_scope(warehouse.spark):
        warehouse.raw.put(
            (
                enrich_missing(repartition_if_small(df, "row_id"), enricher)
                if enricher
                else df
            ),
            load_no,
        )


def pending_loads(table: EnrichedTable) -> list[int]:
    """Return the sorted numbers of the loads that have rows pending enrichment."""
    return sorted(
        load_no
        for (load_no,) in table.read_pending().select("load_no").distinct().collect()
    )


def enrich_pending(warehouse: Warehouse, enricher: Enricher) -> list[int]:
    """Enrich the pending rows of all loads in one run and return the loads where at least one row succeeded.

    Only the pending rows of those loads are rewritten. The run is logged with its input row count per load.
    """
    pending_df = warehouse.raw.read_pending()
    run_log = warehouse.enrichment_runs
    if pending_df.isEmpty():
        return []
    run_log.put(
        pending_df.groupBy("load_no").agg(F.count("*").alias("num_rows")),
        max(run_log.parts(), default=0) + 1,
    )
    run_log.pack()
    with scratch_scope(warehouse.spark):
        enriched_df = enrich_missing(
            repartition_if_small(pending_df.drop("attempts"), "row_id"), enricher
        )
        return warehouse.raw.replace_pending(
            lookup_join(
                enriched_df, _count_runs_per_load(warehouse, "attempts"), ["load_no"]
            )
        )


def enrichment_status(warehouse: Warehouse) -> DataFrame:
    """Return the raw rows with their enrichment ``status`` (``ok``, ``pending`` or ``no_text``) and ``attempts``."""
    df = lookup_join(
        warehouse.raw.read(),
        _count_runs_per_load(warehouse, "runs"),
        ["load_no"],
        "left",
    )
    status = (
        F.when(F.isnull("findings"), "no_text")
        .when(is_pending(), "pending")
        .otherwise("ok")
    )
    attempts = F.coalesce(F.when(is_pending(), F.col("runs")), "attempts", F.lit(0))
    return df.withColumns({"status": status, "attempts": attempts}).drop("runs")


def build_index(warehouse: Warehouse, index: SegmentedIndex | None = None) -> None:
    """Create or replace a search index with one segment per load. Defaults to the keyword index."""
    index = index or warehouse.index
    first_load_no = min(warehouse.raw.parts(), default=0)
    index.build(warehouse.raw.read_part(first_load_no), first_load_no)
    _index_new_loads(warehouse, index)


def rebuild_indexes(warehouse: Warehouse) -> None:
    """Rebuild the keyword index and any other existing indexes after the raw table has been overwritten."""
    for index in warehouse.indexes:
        if index is warehouse.index or index.segments():
            build_index(warehouse, index)


def refresh_indexes(warehouse: Warehouse, through: int | None = None) -> None:
    """Add new raw loads to the existing indexes, optionally only up to and including load ``through``."""
    for index in warehouse.indexes:
        _index_new_loads(warehouse, index, through)


def show_sample(warehouse: Warehouse) -> None:
    """Log ten enriched rows."""
    show(
        "Enriched reviews",
        warehouse.raw.read().select("reference_id", "findings", "sentiment", "summary"),
    )


def _complete_claimed_load(
    warehouse: Warehouse, source: CsvFolder, load_no: int, enricher: Enricher | None
) -> bool:
    """Complete a load that has claimed its files. Return False if it still needs files missing from ``source``."""
    if not warehouse.raw.reaches(load_no):
        claimed_files = warehouse.files.read_part(load_no)
        if not claimed_files.join(source.files, "file_name", "left_anti").isEmpty():
            return False
        _write_records(warehouse, source, load_no, enricher)
    elif not warehouse.quarantine.reaches(load_no):
        warehouse.quarantine.put(warehouse.raw.read_malformed(load_no), load_no)
    return True


def _write_records(
    warehouse: Warehouse,
    source: CsvFolder,
    load_no: int,
    enricher: Enricher | None,
    replace: bool = False,
) -> None:
    """Write the valid records from a load's claimed files, or from all files if ``replace``, to the raw table.

    Malformed records are quarantined.
    """
    with scratch_scope(warehouse.spark):
        records = source.read(None if replace else warehouse.files.read_part(load_no))
        warehouse.raw.put(
            enrich_missing(records, enricher) if enricher else records, load_no, replace
        )
    warehouse.quarantine.put(warehouse.raw.read_malformed(load_no), load_no, replace)


def _count_runs_per_load(warehouse: Warehouse, output_column: str) -> DataFrame:
    return (
        warehouse.enrichment_runs.read()
        .groupBy("load_no")
        .agg(F.count("*").cast("int").alias(output_column))
    )


def _index_new_loads(
    warehouse: Warehouse, index: SegmentedIndex, through: int | None = None
) -> None:
    if indexed_loads := index.segments():
        for load_no in warehouse.raw.parts():
            if load_no > indexed_loads[-1] and (through is None or load_no <= through):
                index.add(warehouse.raw.read_part(load_no), load_no)
