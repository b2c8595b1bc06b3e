"""Predefined corpus jobs. Each takes a SparkSession and a directory with the tables of :mod:`casemart.llm.tables`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.llm import (
    chat,
    jaccard_join,
    language,
    maxscore,
    mixing,
    packing,
    repeats,
)
from casemart.llm.arrays import encode_utf8
from casemart.llm.hnsw import HnswIndex
from casemart.llm.language_model import LanguageModel
from casemart.llm.tables import read_table
from casemart.llm.warc import WebArchive
from casemart.runtime import scratch_path, union_all

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
SOURCE_WEIGHTS = (5, 2, 1)


def pack_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and token id checksum."""
    pieces = packing.chunk_documents(
        read_table(spark, sf_dir, "documents"), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def archive_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages, look each one up by URL in the index, and return metadata for the records read back."""
    pages = read_table(spark, sf_dir, "pages")
    archive = WebArchive.write(pages, scratch_path(spark, "archive"))
    payload_bytes = F.length("payload").cast("bigint").alias("payload_bytes")
    records = archive.read(archive.captures_of(pages))
    return records.select(
        "page_id", payload_bytes, "payload_digest", "record_type", "refers_to", "url"
    )


def mix_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return sampled word counts per document for a corpus-sized mix, with round-robin source weights 5, 2, 1."""
    documents = read_table(spark, sf_dir, "documents")
    return mixing.plan_mix(
        documents, mixing.assign_cyclic_weights(documents, SOURCE_WEIGHTS)
    ).drop("row_key")


def top_inner_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the exact top five other vectors by quantized inner product for every fiftieth id."""
    vectors = maxscore.quantize(read_table(spark, sf_dir, "embeddings"))
    return maxscore.top_inner_products(vectors, _as_queries(vectors, every=50), k=5)


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return ten approximate nearest neighbours from an HNSW index for every hundredth id, excluding self-matches."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return HnswIndex.build(vectors, scratch_path(spark, "graphs")).search(
        _as_queries(vectors, every=100), k=10
    )


def identify_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of every web page and document using a model trained on the document labels.

    Each row has either a ``page_id`` or a ``doc_id``. Documents have no markup, and their source is used as the host.
    """
    documents = read_table(spark, sf_dir, "documents")
    model = LanguageModel.fit(documents)
    doc_predictions = language.identify_languages(
        documents, model, F.col("text"), host=F.col("source")
    )
    page_predictions = language.identify_page_languages(
        read_table(spark, sf_dir, "pages"), model
    )
    prediction_cols = ["language", "confidence", "accepted"]
    predictions = union_all(
        [
            doc_predictions.select("doc_id", *prediction_cols),
            page_predictions.select("page_id", *prediction_cols),
        ]
    )
    return predictions.select("doc_id", "page_id", *prediction_cols)


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents into connected components linked by at least 75% Jaccard similarity of five-word shingles."""
    return jaccard_join.near_duplicate_groups(read_table(spark, sf_dir, "documents"))


def remove_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 200-byte substrings duplicated in the corpus and return per-document statistics and checksums."""
    removed_bytes = F.aggregate(
        "spans", F.lit(0), lambda acc, span: acc + span["stop"] - span["start"]
    )
    return repeats.mark_repeats(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        F.length(encode_utf8("text")).cast("bigint").alias("n_bytes"),
        removed_bytes.cast("bigint").alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2(repeats.kept_bytes(), 256).alias("kept_sha256"),
    )


def chat_perspectives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Render every conversation from each participant's perspective as text and token ids, with loss masks."""
    return chat.with_token_masks(
        chat.rotate_perspectives(read_table(spark, sf_dir, "conversations")).drop(
            "messages"
        )
    )


def _as_queries(vectors: DataFrame, every: int) -> DataFrame:
    return vectors.filter(F.col("vec_id") % every == 0).withColumnRenamed(
        "vec_id", "query_id"
    )
