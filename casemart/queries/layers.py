"""Jobs that build the warehouse from the historical extract, by layer or end to end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casemart import model
from casemart.model import REVIEW_FIELDS, Dimension, Report
from casemart.operators.ordering import number_rows
from casemart.operators.quality import row_counts
from casemart.operators.reports import outcome_report, stack_reports
from casemart.plans import bronze, gold, silver
from casemart.plans.loads import build_warehouse
from casemart.plans.warehouse import Warehouse
from casemart.queries.inputs import (
    land_history,
    new_warehouse,
    scored_facts,
    create_lexicon_enricher,
)
from casemart.runtime import scratch_path
from casemart.sources.csv_files import CsvFolder
from casemart.sources.datasets import HISTORY_LOAD, read_dataset, read_history
from casemart.sources.tables import replace_table
from casemart.sources.uploads import write_uploads


def bronze_layer_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load, enrich and index the historical CSV files and return the raw table."""
    warehouse = new_warehouse(spark)
    bronze.build(
        warehouse, land_history(spark, sf_dir), create_lexicon_enricher(spark, sf_dir)
    )
    return warehouse.raw.read().select(
        "file_name", *REVIEW_FIELDS, "sentiment", "summary"
    )


def silver_layer_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build and validate the star schema from the enriched historical reviews and return the fact table."""
    warehouse = _build_enriched_bronze(spark, sf_dir)
    silver.build(warehouse)
    return warehouse.fact.read().drop("file_name", "load_no")


def gold_layer_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the three reports from the stored star schema and return their union."""
    warehouse = _build_enriched_bronze(spark, sf_dir)
    silver.rebuild_star(warehouse)
    gold.build(warehouse)
    keys = [
        "report_year",
        "diagnosis_category",
        "treatment_category",
        "age_range",
        "patient_gender",
        "determination",
    ]
    return stack_reports(warehouse.report_tables()).select(
        "report", *keys, "num_reviews", "avg_sentiment"
    )


def warehouse_full_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build all layers from the historical CSV files and return the row count of each table."""
    landing_dir = land_history(spark, sf_dir)
    warehouse_dir = scratch_path(spark, "warehouse")
    warehouse = build_warehouse(
        spark, landing_dir, warehouse_dir, create_lexicon_enricher(spark, sf_dir)
    )
    return row_counts(warehouse.star_tables() | warehouse.report_tables())


def csv_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all uploaded CSV records as parsed during ingestion. Malformed records have null fields."""
    landing_dir = scratch_path(spark, "landing")
    write_uploads(read_dataset(spark, sf_dir, "staged_files"), landing_dir)
    return CsvFolder(spark, landing_dir).read().drop("row_id")


def star_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join the stored historical facts to all five dimensions, producing a wide table for ad-hoc analysis."""
    period_columns = ["report_year", "decade", "four_year_bin"]
    return _build_unenriched_star(spark, sf_dir).star(
        "row_id", "reference_id", *period_columns, *model.DESCRIPTIVE_FIELDS
    )


def warehouse_checks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the star schema quality metrics that a build stores: ID uniqueness, row counts and null foreign keys."""
    return silver.run_checks(_build_unenriched_star(spark, sf_dir)).drop("load_no")


def dim_diagnosis(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the diagnosis dimension, with one surrogate key per category and sub-category."""
    return _materialize_dimension(spark, sf_dir, model.DIAGNOSIS)


def dim_treatment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the treatment dimension, with one surrogate key per category and sub-category."""
    return _materialize_dimension(spark, sf_dir, model.TREATMENT)


def dim_patient(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the patient dimension, with one surrogate key per age range and gender."""
    return _materialize_dimension(spark, sf_dir, model.PATIENT)


def dim_review(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the review dimension, with one surrogate key per review type and determination."""
    return _materialize_dimension(spark, sf_dir, model.REVIEW)


def dim_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the date dimension, with a surrogate key, decade and four-year bin for each valid report year."""
    return _materialize_dimension(spark, sf_dir, model.DATE)


def gold_year_determination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate review count and mean sentiment by year and determination."""
    return _materialize_report(spark, sf_dir, model.YEAR_DETERMINATION)


def gold_diag_treat_outcome(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate review count and mean sentiment by year, diagnosis, treatment and determination."""
    return _materialize_report(spark, sf_dir, model.DIAG_TREAT_OUTCOME)


def gold_demographics_outcome(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate review count and mean sentiment by year, age range, gender and determination."""
    return _materialize_report(spark, sf_dir, model.DEMOGRAPHICS_OUTCOME)


def _build_enriched_bronze(spark: SparkSession, sf_dir: str) -> Warehouse:
    warehouse = new_warehouse(spark)
    bronze.append_rows(
        warehouse,
        read_history(spark, sf_dir),
        HISTORY_LOAD,
        create_lexicon_enricher(spark, sf_dir),
    )
    return warehouse


def _build_unenriched_star(spark: SparkSession, sf_dir: str) -> Warehouse:
    warehouse = new_warehouse(spark)
    bronze.append_rows(warehouse, read_history(spark, sf_dir), HISTORY_LOAD)
    silver.rebuild_star(warehouse)
    return warehouse


def _materialize_dimension(
    spark: SparkSession, sf_dir: str, dimension: Dimension
) -> DataFrame:
    warehouse = new_warehouse(spark)
    silver.extend_dimensions(
        warehouse, read_history(spark, sf_dir), HISTORY_LOAD, [dimension], replace=True
    )
    return warehouse.dimensions[dimension].read().drop("load_no")


def _materialize_report(spark: SparkSession, sf_dir: str, report: Report) -> DataFrame:
    """Build and store one report directly from the cleaned reviews, since it needs no surrogate keys."""
    report_df = outcome_report(scored_facts(spark, sf_dir), report)
    return replace_table(
        number_rows(report_df, report.keys), scratch_path(spark, report.name)
    )
