"""Validation and cleaning rules for loading raw reviews into the fact table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemart.functions.cleaning import clean_key, parse_year
from casemart.model import DESCRIPTIVE_FIELDS, OVERTURNED, UPHELD
from casemart.operators.lookup import filter_by_keys, lookup_join
from casemart.runtime import materialize

# Reasons for rejecting a row from the fact table. A row gets the first reason that applies.
NULL_ID = "null_id"
ALREADY_LOADED = "already_loaded"
NULL_YEAR = "null_year"
BAD_YEAR = "bad_year"


def clean_reviews(reviews: DataFrame) -> DataFrame:
    """Clean the descriptive fields present in ``reviews``, and parse ``report_year`` as a number (null if invalid)."""
    input_cols = set(reviews.columns)
    cleaned_cols = {
        field: clean_key(field) for field in DESCRIPTIVE_FIELDS if field in input_cols
    }
    if "report_year" in input_cols:
        cleaned_cols["report_year"] = parse_year("report_year")
    return reviews.withColumns(cleaned_cols)


def is_eligible() -> Column:
    """Return whether a raw review has the required fields of a fact: an id and a valid year."""
    return F.col("reference_id").isNotNull() & parse_year("report_year").isNotNull()


def eligible_reviews(reviews: DataFrame) -> DataFrame:
    """Return the cleaned reviews that have an id and a valid year. For an initial load, these are its facts."""
    return clean_reviews(reviews.filter(is_eligible()))


def is_overturned() -> Column:
    """Return true if the cleaned determination is overturned, false if upheld, otherwise null."""
    determination = F.col("determination")
    return F.when(determination.isin(OVERTURNED, UPHELD), determination == OVERTURNED)


def filter_decided_reviews(cleaned_df: DataFrame) -> DataFrame:
    """Keep the cleaned reviews that were upheld or overturned, and add an ``overturned`` flag."""
    return cleaned_df.filter(
        F.col("determination").isin(OVERTURNED, UPHELD)
    ).withColumn("overturned", is_overturned())


def find_already_loaded_ids(load_df: DataFrame, existing_facts: DataFrame) -> DataFrame:
    """Materialize the load's distinct ``reference_id`` values already in ``existing_facts``. Only ids are read."""
    loaded_ids = filter_by_keys(
        existing_facts.select("reference_id"), load_df, "reference_id"
    ).distinct()
    return materialize(loaded_ids).withColumn("_resent", F.lit(True))


def validate_load(load_df: DataFrame, loaded_ids: DataFrame | None) -> DataFrame:
    """Add a reject ``reason`` to one load's raw rows, null for valid rows.

    Facts are never updated: ids from :func:`find_already_loaded_ids` are rejected; duplicates within the load are kept.
    """
    if loaded_ids is None:
        return load_df.withColumn("reason", _reject_reason(F.lit(False)))
    joined_df = lookup_join(load_df, loaded_ids, ["reference_id"], "left")
    return joined_df.withColumn("reason", _reject_reason(F.col("_resent"))).drop(
        "_resent"
    )


def validate_loads(reviews: DataFrame) -> DataFrame:
    """Validate all loads in one pass. Equivalent to applying :func:`validate_load` to each load in order."""
    load_ranges = reviews.groupBy("reference_id").agg(
        F.min(F.when(is_eligible(), F.col("load_no"))).alias("_fact_load"),
        F.max("load_no").alias("_last_load"),
    )
    resent_ids = materialize(
        load_ranges.filter("_fact_load < _last_load").drop("_last_load")
    )
    joined_df = lookup_join(reviews, resent_ids, ["reference_id"], "left")
    return joined_df.withColumn(
        "reason", _reject_reason(F.col("_fact_load") < F.col("load_no"))
    ).drop("_fact_load")


def admitted(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation, cleaned for the fact table."""
    return clean_reviews(validated_df.filter(F.col("reason").isNull()).drop("reason"))


def filter_rejected_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that failed validation, unchanged."""
    return validated_df.filter(F.col("reason").isNotNull())


def _reject_reason(already_loaded: Column) -> Column:
    return (
        F.when(F.col("reference_id").isNull(), NULL_ID)
        .when(already_loaded, ALREADY_LOADED)
        .when(F.col("report_year").isNull(), NULL_YEAR)
        .when(parse_year("report_year").isNull(), BAD_YEAR)
    )
