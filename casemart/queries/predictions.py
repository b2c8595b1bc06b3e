"""Prediction jobs using models trained on the historical reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casemart.models.diagnosis import DiagnosisModel
from casemart.models.overturn import OverturnModel
from casemart.models.tone import ToneModel, mean_tones
from casemart.operators.reviews import clean_reviews, is_overturned
from casemart.queries.inputs import historical_facts
from casemart.runtime import scratch_path, repartition_if_small
from casemart.sources.datasets import read_dataset, read_history


def adjusted_overturn_odds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the adjusted overturn odds ratio for each value of age, gender and the other attributes."""
    model = OverturnModel(spark, scratch_path(spark, "overturn-model"))
    model.fit(historical_facts(spark, sf_dir))
    return model.odds_ratios()


def overturn_prediction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on historical reviews only and return each delta review's overturn probability and actual outcome."""
    model = OverturnModel(spark, scratch_path(spark, "overturn-model"))
    model.fit(clean_reviews(read_history(spark, sf_dir)))
    predictions = model.predict(
        clean_reviews(read_dataset(spark, sf_dir, "review_deltas"))
    )
    return predictions.select(
        "row_id", "overturn_probability", is_overturned().alias("overturned")
    )


def sentiment_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on reader ratings and return each review's predicted sentiment and mean rating."""
    mean_ratings = mean_tones(read_dataset(spark, sf_dir, "finding_ratings"))
    history = repartition_if_small(read_history(spark, sf_dir), "row_id")
    model = ToneModel(spark, scratch_path(spark, "tone-model"))
    model.fit(history.join(mean_ratings, "row_id"))
    return (
        model.score(history)
        .join(mean_ratings, "row_id", "left")
        .select("row_id", "mean_tone", "sentiment")
    )


def diagnosis_imputation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each delta review's stated diagnosis category and the category predicted from its findings."""
    model = DiagnosisModel(spark, scratch_path(spark, "diagnosis-model"))
    model.fit(clean_reviews(read_history(spark, sf_dir)))
    predictions = model.suggest(
        clean_reviews(read_dataset(spark, sf_dir, "review_deltas"))
    )
    return predictions.selectExpr(
        "row_id",
        "diagnosis_category AS stated_category",
        "suggestion AS suggested_category",
    )
