"""Data quality checks on incoming data and load audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.model import DESCRIPTIVE_FIELDS, DIMENSIONS, LENGTH_LIMITS
from casemart.operators import changes, load_audits, quality
from casemart.operators.reviews import admitted, clean_reviews, validate_loads
from casemart.operators.spelling import group_spelling_variants
from casemart.operators.star import add_surrogate_keys
from casemart.plans import silver
from casemart.queries.inputs import new_warehouse
from casemart.sources.csv_files import parse_csv
from casemart.sources.datasets import (
    HISTORY_LOAD,
    read_dataset,
    read_history,
    read_reviews,
)

# LIKE pattern that identifies delta review IDs.
DELTA_ID_PATTERN = "%SAM%"


def check_uniqueness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check whether ``reference_id`` is unique across the raw rows of all loads."""
    return quality.id_uniqueness(read_reviews(spark, sf_dir))


def check_null_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the delta rows that would get a null foreign key when joined to the historical dimensions."""
    warehouse = new_warehouse(spark)
    silver.extend_dimensions(warehouse, read_history(spark, sf_dir), HISTORY_LOAD)
    deltas_df = clean_reviews(read_dataset(spark, sf_dir, "review_deltas"))
    return quality.count_null_keys(
        add_surrogate_keys(deltas_df, warehouse.members()), DIMENSIONS
    )


def check_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count nulls and length violations in the incoming reviews, with values trimmed as in the star schema."""
    trimmed_df = read_reviews(spark, sf_dir).withColumns(
        {field: F.trim(field) for field in DESCRIPTIVE_FIELDS}
    )
    return quality.check_column_constraints(trimmed_df, LENGTH_LIMITS)


def check_csv_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report data quality issues in each uploaded CSV file before loading."""
    uploads_df = read_dataset(spark, sf_dir, "staged_files")
    return quality.file_defects(uploads_df, parse_csv(uploads_df))


def check_delta_arrival(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check whether reviews matching ``DELTA_ID_PATTERN`` reached both the raw table and the fact table."""
    return load_audits.trace_ids(read_reviews(spark, sf_dir), DELTA_ID_PATTERN)


def check_load_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure each delta load's distribution drift from earlier loads to detect recoded or swapped fields."""
    return changes.value_drift(
        clean_reviews(read_reviews(spark, sf_dir)), ["report_year", *DESCRIPTIVE_FIELDS]
    )


def load_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile each load's raw row count with its fact and rejected row counts."""
    return load_audits.reconcile_loads(read_reviews(spark, sf_dir))


def resent_review_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the field-level updates that the insert-only fact table ignored."""
    diff_df = load_audits.ignored_amendments(
        read_reviews(spark, sf_dir), read_dataset(spark, sf_dir, "review_deltas")
    )
    return diff_df.select(
        "row_id", "field_name", "reference_id", "stored_value", "sent_value"
    )


def review_timeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each review's SCD Type 2 history, with validity ranges by load number for point-in-time queries."""
    return changes.review_versions(read_reviews(spark, sf_dir))


def late_arrival_restatement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how each delta load's late-arriving facts changed the counts for previously reported years."""
    return load_audits.restated_years(
        admitted(validate_loads(read_reviews(spark, sf_dir)))
    )


def member_variant_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group sub-category spelling variants transitively and propose a canonical spelling for each group."""
    columns = {
        "diagnosis": "diagnosis_sub_category",
        "treatment": "treatment_sub_category",
    }
    return group_spelling_variants(clean_reviews(read_history(spark, sf_dir)), columns)
