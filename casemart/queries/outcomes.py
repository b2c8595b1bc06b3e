"""Analyses of review outcomes for the historical denials."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casemart.operators import outcomes
from casemart.operators.reviews import clean_reviews
from casemart.queries.inputs import historical_facts
from casemart.sources.datasets import read_history


def overturn_rate_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the yearly overturn rate and its change for each review type to detect shifts in decisions."""
    return outcomes.overturn_trend(historical_facts(spark, sf_dir))


def overturn_hotspots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten clinical areas per year by number of overturned denials."""
    return outcomes.overturn_hotspots(historical_facts(spark, sf_dir))


def demographic_disparity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare observed and expected overturned denials for each age and gender group, adjusting for case mix."""
    return outcomes.demographic_disparity(historical_facts(spark, sf_dir))


def demographics_masked(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count outcomes by year, age range and gender for external use, masking counts that could identify a patient."""
    return outcomes.masked_outcome_counts(
        historical_facts(spark, sf_dir), "report_year", "age_range", "patient_gender"
    )


def period_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate outcomes by four-year bin, by decade and overall."""
    return outcomes.period_rollup(historical_facts(spark, sf_dir))


def clinical_drilldown(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate outcomes at each level from the grand total down to the treatment sub-category."""
    return outcomes.clinical_drilldown(historical_facts(spark, sf_dir))


def outcome_terms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten terms in the findings most associated with overturned denials, per diagnosis category."""
    return outcomes.outcome_terms(clean_reviews(read_history(spark, sf_dir)))
