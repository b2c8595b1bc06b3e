"""Sentiment and summaries of the historical findings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casemart.functions.text import count_sentences, first_and_last_sentences
from casemart.queries.inputs import create_lexicon_enricher
from casemart.runtime import repartition_if_small
from casemart.sources.datasets import read_history


def text_sentiment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the sentiment of each review's findings using the supplied lexicon, with negation handling."""
    scored = create_lexicon_enricher(spark, sf_dir).score(
        repartition_if_small(read_history(spark, sf_dir), "row_id")
    )
    return scored.select("row_id", "sentiment", "matched_tokens")


def text_summarize(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each review's findings by extracting the first and last sentences (the case and the ruling)."""
    return repartition_if_small(read_history(spark, sf_dir), "row_id").select(
        "row_id",
        count_sentences("findings").alias("num_sentences"),
        first_and_last_sentences("findings").alias("summary"),
    )


def enrich_all(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each review's sentiment and summary, as computed during a load."""
    enriched = create_lexicon_enricher(spark, sf_dir)(
        repartition_if_small(read_history(spark, sf_dir), "row_id")
    )
    return enriched.select("row_id", "reference_id", "sentiment", "summary")
