"""Parquet input tables for the built-in corpus queries, each stored as a ``<name>.parquet`` file or directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casemart.sources.folders import literal_path

COLUMNS = {
    "documents": ["doc_id", "text", "lang", "source", "n_chars"],
    "embeddings": ["vec_id", "embedding"],
    "pages": ["page_id", "url", "html"],
    "conversations": ["conv_id", "turn", "role", "text"],
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table, including any columns not listed in :data:`COLUMNS`."""
    return spark.read.parquet(f"{literal_path(folder)}/{name}.parquet")
