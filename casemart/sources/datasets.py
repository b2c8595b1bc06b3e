"""Parquet input datasets for the built-in queries, each a ``<name>.parquet`` file or folder under a common folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.model import REVIEW_FIELDS, string_columns_ddl
from casemart.sources.folders import file_stream, literal_path

SCHEMAS = {
    "review_history": f"row_id bigint, {string_columns_ddl(REVIEW_FIELDS)}",
    "review_deltas": f"row_id bigint, load_no int, landed_at timestamp, {string_columns_ddl(REVIEW_FIELDS)}",
    "staged_files": "file_name string, load_no int, landed_at timestamp, content string",
    "finding_vectors": "row_id bigint, embedding array<float>",
    "finding_ratings": "row_id bigint, rater string, tone int",
    "saved_searches": (
        "search_id bigint, query_text string, filter_year string, filter_category string, embedding array<float>"
    ),
    "search_calls": "call_id bigint, called_at timestamp, request_json string, response_json string",
    "sentiment_lexicon": "term string, weight int",
    "case_findings": f"row_id bigint, load_no int, {string_columns_ddl(REVIEW_FIELDS)}",
    "concept_questions": "question_id bigint, query_text string, filter_year string, filter_category string",
}

# The historical extract is the first load; the deltas are numbered from 1.
HISTORY_LOAD = 0


def read_dataset(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a dataset with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        f"{literal_path(folder)}/{name}.parquet"
    )


def stream_dataset(
    spark: SparkSession, folder: str, name: str, max_batch_bytes: int | None = None
) -> DataFrame:
    """Stream a dataset's files regardless of age, in micro-batches of about ``max_batch_bytes`` if given."""
    # A file stream requires a folder or a glob. The braces make the path a glob, which also matches a single file.
    pattern = f"{literal_path(folder)}/{{{name}.parquet}}"
    return file_stream(spark, max_batch_bytes).schema(SCHEMAS[name]).parquet(pattern)


def read_history(spark: SparkSession, folder: str) -> DataFrame:
    """Read the historical reviews and add their ``load_no``."""
    return read_dataset(spark, folder, "review_history").withColumn(
        "load_no", F.lit(HISTORY_LOAD)
    )


def read_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Read the reviews from all loads. ``load_no`` and ``row_id`` form the composite key."""
    return read_history(spark, folder).unionByName(
        read_dataset(spark, folder, "review_deltas").drop("landed_at")
    )


def split_loads(df: DataFrame) -> dict[int, DataFrame]:
    """Split ``df`` by ``load_no``, in ascending order. Only the load numbers are collected to the driver."""
    load_numbers = sorted(
        row.load_no for row in df.select("load_no").distinct().collect()
    )
    return {load_no: df.filter(F.col("load_no") == load_no) for load_no in load_numbers}


def read_loads(spark: SparkSession, folder: str) -> dict[int, DataFrame]:
    """Read the reviews as one DataFrame per load, in arrival order."""
    deltas_df = read_dataset(spark, folder, "review_deltas")
    return {HISTORY_LOAD: read_history(spark, folder), **split_loads(deltas_df)}
