"""Jobs that apply incremental (delta) loads on top of the historical extract."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart import model
from casemart.model import REVIEW_FIELDS, Dimension
from casemart.operators import star
from casemart.operators.load_audits import table_growth
from casemart.operators.reviews import admitted, filter_rejected_rows, validate_loads
from casemart.plans import bronze, publication, silver
from casemart.plans.loads import (
    process_pending_loads,
    load_files,
    load_rows,
    roll_back_load,
)
from casemart.plans.merges import CurrentReviews, RunningReport
from casemart.plans.warehouse import Warehouse
from casemart.queries.inputs import (
    LoadLog,
    new_warehouse,
    saved_searches,
    create_lexicon_enricher,
)
from casemart.runtime import log, scratch_path, repartition_if_small, union_all
from casemart.search.ranking import count_matches
from casemart.sources.datasets import (
    HISTORY_LOAD,
    read_dataset,
    read_loads,
    read_reviews,
    split_loads,
)
from casemart.sources.folders import literal_path
from casemart.sources.tables import replace_table
from casemart.sources.uploads import write_uploads

# Number of latest members to show per dimension after a load.
LATEST_MEMBER_LIMITS = {
    model.DIAGNOSIS: 10,
    model.TREATMENT: 10,
    model.PATIENT: 1,
    model.REVIEW: 4,
    model.DATE: 6,
}


class _SimulatedReportError(RuntimeError):
    """Raised to simulate a report rebuild failure."""


def incremental_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Process each load through all layers and return the facts joined to the stored dimensions."""
    return _build_loaded_warehouse(spark, sf_dir).star(
        "load_no", "row_id", *REVIEW_FIELDS, "sentiment", "summary"
    )


def gold_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each report's totals before and after each delta load's rebuild, with the fact row count."""
    audits_df = _build_loaded_warehouse(spark, sf_dir).audits.read()
    return audits_df.filter(F.col("load_no") > HISTORY_LOAD).select(
        "load_no", *audits_df.drop("load_no").columns
    )


def incremental_load_from_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest each batch of CSV files through a single landing folder and return the final yearly report."""
    warehouse = new_warehouse(spark)
    landing_dir = scratch_path(spark, "landing")
    enricher = create_lexicon_enricher(spark, sf_dir)
    for load_no, uploads_df in split_loads(
        read_dataset(spark, sf_dir, "staged_files")
    ).items():
        write_uploads(uploads_df, landing_dir)
        load_files(warehouse, landing_dir, enricher, load_no)
    return warehouse.reports[model.YEAR_DETERMINATION].read()


def incremental_load_restart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Simulate crash recovery: interrupt the last load before its fact insert, resume it, then resubmit it.

    Returns the number of rows each load added to each table, which must match an uninterrupted run.
    """
    loads = read_loads(spark, sf_dir)
    *earlier_load_nos, last_load_no = loads

    def submit_load(warehouse: Warehouse, load_no: int) -> None:
        bronze.append_rows(warehouse, loads[load_no], load_no)
        silver.process_missing_loads(warehouse)

    interrupted_warehouse = new_warehouse(spark)
    for load_no in earlier_load_nos:
        submit_load(interrupted_warehouse, load_no)
    bronze.append_rows(interrupted_warehouse, loads[last_load_no], last_load_no)
    silver.extend_dimensions(
        interrupted_warehouse,
        interrupted_warehouse.raw.read_part(last_load_no),
        last_load_no,
    )

    restarted_warehouse = Warehouse(spark, interrupted_warehouse.root)
    silver.process_missing_loads(restarted_warehouse)
    submit_load(restarted_warehouse, last_load_no)
    return table_growth(
        restarted_warehouse.star_tables(), restarted_warehouse.raw.parts()
    )


def warehouse_publish(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the ten tables as plain Parquet after each load and return their counts as read by another session."""
    warehouse = new_warehouse(spark)
    enricher = create_lexicon_enricher(spark, sf_dir)
    reader_session = spark.newSession()
    totals_log = LoadLog(
        spark, "table_name string, row_count bigint, total_reviews bigint"
    )
    paths = publication.published_paths(warehouse)
    for load_no, load_df in read_loads(spark, sf_dir).items():
        load_rows(warehouse, {load_no: load_df}, enricher)
        publication.publish(warehouse)
        totals = (
            _table_totals(name, reader_session.read.parquet(literal_path(path)))
            for name, path in paths.items()
        )
        totals_log.put(union_all(totals), load_no)
    return totals_log.read()


def load_search_freshness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Simulate an outage: apply the deltas as one backlog while report rebuilds fail, then recover the reports.

    Returns the match counts for each saved search, queried from the stored index right after each raw append.
    """
    warehouse = new_warehouse(spark)
    enricher = create_lexicon_enricher(spark, sf_dir)
    search_batch = saved_searches(spark, sf_dir)
    match_counts_log = LoadLog(
        spark, "search_id bigint, num_matches bigint, new_matches bigint"
    )

    def run_searches(load_no: int) -> None:
        match_counts_log.put(
            count_matches(warehouse.index, search_batch, load_no), load_no
        )

    def fail_report_rebuild(_: Warehouse, load_no: int) -> None:
        raise _SimulatedReportError(
            f"The reports of load {load_no} could not be rebuilt."
        )

    delta_loads = read_loads(spark, sf_dir)
    bronze.append_rows(warehouse, delta_loads.pop(HISTORY_LOAD), HISTORY_LOAD, enricher)
    bronze.build_index(warehouse)
    run_searches(HISTORY_LOAD)
    process_pending_loads(warehouse)
    try:
        load_rows(
            warehouse,
            delta_loads,
            enricher,
            when_searchable=run_searches,
            rebuild_reports=fail_report_rebuild,
        )
    except _SimulatedReportError as error:
        log.warning("%s All loads are searchable; finishing them now.", error)
        process_pending_loads(warehouse)
    return match_counts_log.read()


def load_withdraw(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all loads, roll back the first delta, and label each fact ``kept``, ``removed`` or ``admitted``."""
    warehouse = new_warehouse(spark)
    join_keys = ["load_no", "row_id"]
    loads = read_loads(spark, sf_dir)
    enricher = create_lexicon_enricher(spark, sf_dir)
    bronze.append_rows(warehouse, loads[HISTORY_LOAD], HISTORY_LOAD, enricher)
    bronze.build_index(warehouse)
    load_rows(warehouse, loads, enricher)

    def read_fact_snapshot(alias: str) -> DataFrame:
        value_columns = ["reference_id", "report_year", "determination"]
        return warehouse.star(*join_keys, *value_columns).select(
            *join_keys, F.struct(*value_columns).alias(alias)
        )

    before_df = read_fact_snapshot("before")
    if delta_load_nos := loads.keys() - {HISTORY_LOAD}:
        roll_back_load(warehouse, min(delta_load_nos))
    change_type = (
        F.when(F.isnull("after"), "removed")
        .when(F.isnull("before"), "admitted")
        .otherwise("kept")
    )
    diff_df = before_df.join(read_fact_snapshot("after"), join_keys, "full").withColumn(
        "fact", F.coalesce("after", "before")
    )
    return diff_df.select(*join_keys, "fact.*", change_type.alias("change"))


def bronze_delta_append(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append each upload's new CSV files to the raw table, pending enrichment, and return the delta rows."""
    warehouse = new_warehouse(spark)
    landing_dir = scratch_path(spark, "landing")
    for load_no, uploads_df in split_loads(
        read_dataset(spark, sf_dir, "staged_files")
    ).items():
        write_uploads(uploads_df, landing_dir)
        bronze.append_files(warehouse, landing_dir, load_no=load_no)
    deltas_df = warehouse.raw.read().filter(F.col("load_no") > HISTORY_LOAD)
    return deltas_df.select(
        "load_no", "file_name", *REVIEW_FIELDS, "sentiment", "summary"
    )


def dim_append(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the four text dimensions incrementally and return each member with its surrogate key and first load."""
    return star.union_dimensions(
        _build_incremental_dimensions(spark, sf_dir, model.TEXT_DIMENSIONS)
    )


def dim_date_append(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the date dimension incrementally. A late-arriving year gets a higher key than the years already loaded."""
    return _build_incremental_dimensions(spark, sf_dir, [model.DATE])[model.DATE]


def newest_members(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the members with the highest surrogate keys in each dimension after all loads."""
    latest_df = star.get_latest_members(
        _build_incremental_dimensions(spark, sf_dir, model.DIMENSIONS),
        LATEST_MEMBER_LIMITS,
    )
    return latest_df.select(
        "dimension", "surrogate_key", "load_no", "value_1", "value_2"
    )


def fact_append(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Insert each load's new reviews into the star schema and return the facts with their surrogate keys."""
    warehouse = new_warehouse(spark)
    for load_no, load_df in read_loads(spark, sf_dir).items():
        bronze.append_rows(warehouse, load_df, load_no)
    silver.process_missing_loads(warehouse)
    foreign_keys = [dimension.key for dimension in model.DIMENSIONS]
    return warehouse.fact.read().select(
        "load_no", "row_id", "reference_id", *foreign_keys
    )


def fact_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine the raw reviews rejected from the fact table and return them with the rejection reason."""
    rejected_df = replace_table(
        filter_rejected_rows(validate_loads(read_reviews(spark, sf_dir))),
        scratch_path(spark, "rejects"),
    )
    return rejected_df.select(
        "load_no", "row_id", "reference_id", "report_year", "reason"
    )


def fact_upsert_latest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert each load into a table that keeps the latest version of each review."""
    current_reviews = CurrentReviews(spark, scratch_path(spark, "current-reviews"))
    for load_no, load_df in read_loads(spark, sf_dir).items():
        current_reviews.merge(load_df, load_no)
    return current_reviews.read()


def gold_incremental_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update the clinical report incrementally by merging only each load's new facts."""
    report = RunningReport(
        spark, scratch_path(spark, "running-report"), model.DIAG_TREAT_OUTCOME
    )
    facts_df = admitted(validate_loads(read_reviews(spark, sf_dir)))
    enricher = create_lexicon_enricher(spark, sf_dir)
    for load_no in read_loads(spark, sf_dir):
        report.merge(
            enricher.score(
                repartition_if_small(
                    facts_df.filter(F.col("load_no") == load_no), "row_id"
                )
            ),
            load_no,
        )
    return report.read()


def _build_loaded_warehouse(spark: SparkSession, sf_dir: str) -> Warehouse:
    warehouse = new_warehouse(spark)
    load_rows(
        warehouse, read_loads(spark, sf_dir), create_lexicon_enricher(spark, sf_dir)
    )
    return warehouse


def _table_totals(table_name: str, df: DataFrame) -> DataFrame:
    """Return a table's row count and, for report tables, the total review count."""
    review_count = (
        F.sum("num_reviews")
        if "num_reviews" in df.columns
        else F.lit(None).cast("bigint")
    )
    return df.agg(
        F.lit(table_name).alias("table_name"),
        F.count("*").alias("row_count"),
        review_count.alias("total_reviews"),
    )


def _build_incremental_dimensions(
    spark: SparkSession, sf_dir: str, dimensions: Sequence[Dimension]
) -> star.Members:
    warehouse = new_warehouse(spark)
    for load_no, load_df in read_loads(spark, sf_dir).items():
        silver.extend_dimensions(warehouse, load_df, load_no, dimensions)
    return warehouse.members(dimensions)
