"""BM25 and term-vector cosine scoring, and reciprocal rank fusion."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casemart.operators.ordering import ranking_order, top_per_group
from casemart.search.batch import SearchBatch
from casemart.search.contenders import contending_entries
from casemart.search.index import SearchIndex
from casemart.search.postings import DOCUMENT_KEY, Postings

# BM25's term saturation and length normalization (Robertson and Zaragoza, 2009).
BM25_K1 = 1.2
BM25_B = 0.75

# Reciprocal rank fusion (Cormack, Clarke and Büttcher, SIGIR 2009): each of the top RRF_DEPTH rows of a
# ranking scores 1 / (RRF_K + rank).
RRF_K = 60
RRF_DEPTH = 100


def search(
    index: SearchIndex,
    query: str,
    columns: Sequence[str] = (),
    filters: Mapping[str, str] | None = None,
    limit: int = 10,
) -> DataFrame:
    """Return the hits for a free-text ``query``, best first, by rank fusion of their BM25 and cosine scores.

    The result has ``hit_rank``, the document key, the stored ``columns`` and both scores. ``filters`` are exact matches
    on the index's attributes and apply before ranking; term statistics always cover the whole index.
    """
    if unknown := set(filters or ()) - set(index.attributes):
        raise ValueError(
            f"Cannot filter on {sorted(unknown)}; the index has the attributes {index.attributes}."
        )
    if limit < 1:
        raise ValueError("The limit must be at least 1.")
    batch = SearchBatch.of_one(index.spark, query, filters or {})
    hits = index.fetch(
        hybrid_hits(score_matches(index.postings(batch.terms), batch, filters), limit),
        columns,
    )
    sorted_hits = hits.orderBy("hit_rank").limit(limit)
    return sorted_hits.select(
        "hit_rank", *DOCUMENT_KEY, *columns, "cosine_similarity", "text_match"
    )


def score_matches(
    postings: Postings, batch: SearchBatch, filters: Mapping[str, str] | None = None
) -> DataFrame:
    """Compute ``text_match`` (BM25) and ``cosine_similarity`` for every match of every search.

    The cosine weights document terms by ``1 + ln(tf)`` and query terms by ``idf`` (Salton and Buckley, 1988).
    ``filters`` are attribute values required by all of the searches, which can be pushed down to the scan.
    """
    return _aggregate_scores(
        batch.join_terms(postings.entries(filters), _term_weights(postings, batch))
    )


def score_top_candidates(postings: Postings, batch: SearchBatch) -> DataFrame:
    """Return a subset of :func:`score_matches` that includes each search's top ``depth`` matches by either score.

    ``depth`` is a column of the searches. Other matches are pruned before they become rows, which suits large batches.
    """
    return _aggregate_scores(
        contending_entries(
            postings, batch, _term_weights(postings, batch), BM25_K1, BM25_B
        )
    )


def count_matches(
    index: SearchIndex, batch: SearchBatch, latest_segment: int
) -> DataFrame:
    """Count each search's matches in the whole index (``num_matches``) and in ``latest_segment`` (``new_matches``)."""
    entries = batch.join_terms(index.postings(batch.terms).entries(), batch.by_term())
    # When any one term is enough, a match needs only one bit, so 64 consecutive ids are shuffled as one bitmap row.
    # A null id sets no bit and counts as one match.
    bucket = (
        F.when(F.col("required") > 1, F.col("row_id"))
        .otherwise(F.shiftright("row_id", 6))
        .alias("span")
    )
    num_docs = F.coalesce(
        F.bit_count(F.bit_or(F.expr("shiftleft(1L, int(row_id & 63))"))), F.lit(1)
    ).alias("size")
    buckets = entries.groupBy("search_id", "required", "segment", bucket).agg(
        num_docs, F.count("*").alias("entries")
    )
    zero_counts = batch.searches.select("search_id", F.lit(0).alias("size"))
    matches = buckets.filter("entries >= required").unionByName(
        zero_counts, allowMissingColumns=True
    )
    return matches.groupBy("search_id").agg(
        F.sum("size").alias("num_matches"),
        F.sum(
            F.when(F.col("segment") == latest_segment, F.col("size")).otherwise(0)
        ).alias("new_matches"),
    )


def top_hits(scored: DataFrame, score_col: str, limit: int = 10) -> DataFrame:
    """Return each search's top ``limit`` rows by ``score_col``, with ``hit_rank``. Ties go to the lower ``row_id``."""
    key_cols = [name for name in DOCUMENT_KEY if name in scored.columns]
    return top_per_group(
        scored, ["search_id"], ranking_order(score_col, *key_cols), limit, "hit_rank"
    )


def hybrid_hits(
    scored: DataFrame, limit: int = 10, limit_col: str | None = None
) -> DataFrame:
    """Return each search's top matches by fusing their ranks under both scores of :func:`score_matches`.

    ``limit_col`` optionally names a column of per-search limits, each at most ``limit``.
    """
    search_limit = F.col(limit_col) if limit_col else F.lit(limit)
    rankings = scored.select(
        "*",
        F.posexplode(F.array("text_match", "cosine_similarity")).alias(
            "ranking", "score"
        ),
    )
    order = ranking_order("score", *DOCUMENT_KEY)
    ranked = top_per_group(
        rankings, ["search_id", "ranking"], order, max(RRF_DEPTH, limit), "hit_rank"
    )
    candidates = ranked.filter(
        F.col("hit_rank") <= F.greatest(search_limit, F.lit(RRF_DEPTH))
    )
    return fuse_rankings(candidates.select(*scored.columns, "hit_rank"), limit).filter(
        F.col("hit_rank") <= search_limit
    )


def fuse_rankings(ranked: DataFrame, limit: int = 10) -> DataFrame:
    """Merge unioned rankings into one by ``fused_score``. Rows that differ only in ``hit_rank`` are the same hit."""
    key_cols = [name for name in ranked.columns if name != "hit_rank"]
    # Each search has only a few ranked rows left, so one shuffle by search serves the sum and the final ranking.
    per_hit = ranked.repartition("search_id").groupBy(*key_cols)
    fused = per_hit.agg(F.sum(1 / (RRF_K + F.col("hit_rank"))).alias("fused_score"))
    return top_hits(fused, "fused_score", limit)


def reorder_hits(hits: DataFrame, score_col: str, limit: int = 10) -> DataFrame:
    """Rerank the ``limit`` hits returned by :func:`search` by ``score_col``."""
    return top_hits(hits.withColumn("search_id", F.lit(0)), score_col, limit).drop(
        "search_id"
    )


def _aggregate_scores(entries: DataFrame) -> DataFrame:
    tf = F.col("tf")
    saturation = BM25_K1 * (
        1 - BM25_B + BM25_B * F.col("length") / F.col("mean_length")
    )
    return (
        entries.groupBy("search_id", "required", *DOCUMENT_KEY)
        .agg(
            F.sum(F.col("idf") * (BM25_K1 + 1) * tf / (tf + saturation)).alias(
                "text_match"
            ),
            F.least(
                F.sum(F.col("unit_idf") * (1 + F.log(tf)) / F.col("norm")), F.lit(1.0)
            ).alias("cosine_similarity"),
            F.count("*").alias("matched_terms"),
        )
        .filter("matched_terms >= required")
        .select("search_id", *DOCUMENT_KEY, "text_match", "cosine_similarity")
    )


def _term_weights(postings: Postings, batch: SearchBatch) -> DataFrame:
    num_documents, num_tokens = postings.corpus_size()
    mean_length = num_tokens / num_documents if num_documents else 1.0
    doc_freq = F.coalesce("num_documents", F.lit(0))
    idf = F.log1p((num_documents - doc_freq + 0.5) / (doc_freq + 0.5))
    query_norm = F.sqrt(F.sum(idf * idf).over(Window.partitionBy("search_id")))
    return (
        batch.by_term()
        .join(postings.statistics(), "term", "left")
        .withColumns(
            {
                "idf": idf,
                "unit_idf": idf / query_norm,
                "mean_length": F.lit(mean_length),
            }
        )
        .drop("terms", "num_documents", "num_occurrences")
    )
