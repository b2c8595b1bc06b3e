"""Five-stage pipeline of :mod:`casemart.llm` operators that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and reads only ``docs``. Columns outside the documents schema are ignored,
and empty input produces empty output. Every stage except the last returns the documents schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.llm import jaccard_join, language, mixing, packing, repeats
from casemart.llm.language_model import UNKNOWN_LANGUAGE, LanguageModel
from casemart.llm.queries import END_OF_DOCUMENT, SEQUENCE_TOKENS, SOURCE_WEIGHTS
from casemart.llm.tables import COLUMNS, read_table
from casemart.runtime import scratch_path

DOCUMENT_COLUMNS = COLUMNS["documents"]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Set ``lang`` to the predicted language and drop documents with no letters or no confident prediction.

    The model is trained on the existing ``lang`` labels. Without any labels it cannot predict a language, so every
    document that contains a letter is returned unchanged.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    model = LanguageModel.fit(docs)
    if model.languages == [UNKNOWN_LANGUAGE]:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    predictions_df = language.identify_languages(
        docs, model, F.col("text"), host=F.col("source")
    )
    return (
        predictions_df.filter("accepted")
        .withColumn("lang", F.col("language"))
        .select(*DOCUMENT_COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the lowest id per group. Texts with no words are all kept."""
    return jaccard_join.drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 200-byte substring that occurs more than once, and drop documents left with no words as a result.

    Documents with no repeated substring, including null and empty ones, are returned unchanged.
    """
    has_no_repeats = F.size("spans") == 0
    cleaned_df = repeats.mark_repeats(docs.select(*DOCUMENT_COLUMNS)).withColumn(
        "text", repeats.kept_text()
    )
    n_chars = F.when(has_no_repeats, F.col("n_chars")).otherwise(F.length("text"))
    return (
        cleaned_df.filter(has_no_repeats | F.col("text").rlike(mixing.WORD_PATTERN))
        .withColumn("n_chars", n_chars)
        .select(*DOCUMENT_COLUMNS)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times to match cyclic source weights of 5, 2, 1. Null counts as a source."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return mixing.apply_mix(
        docs, mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk every row, including duplicates and null texts, and assign each chunk a sequence and offset."""
    chunks_df = packing.chunk_documents(docs, SEQUENCE_TOKENS, END_OF_DOCUMENT)
    return packing.pack_pieces(chunks_df, SEQUENCE_TOKENS).select(
        "doc_id",
        "piece",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, passing results between them as Parquet in shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
