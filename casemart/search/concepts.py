"""Stored indexes for semantic search, which also matches different wordings of the same condition."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemart.batches import (
    build_membership_lookup,
    to_list_array,
    factorize_columns,
    find_run_boundaries,
)
from casemart.functions.vectors import is_valid_vector
from casemart.model import string_columns_ddl
from casemart.operators.ordering import ranking_order, top_per_group
from casemart.runtime import materialize, repartition_if_small
from casemart.search.batch import SearchBatch
from casemart.search.meanings import (
    WORD_VECTOR_DIM,
    distinct_words,
    embed,
    assign_blocks,
    fit_word_vectors,
)
from casemart.search.postings import DOCUMENT_KEY
from casemart.search.segments import SegmentedIndex
from casemart.search.vector_index import VectorIndex
from casemart.search.vectors import compute_similarities
from casemart.sources.tables import Table


class _LearnedEmbeddingIndex(SegmentedIndex):
    """Base index that fits word vectors once at build time and uses them to embed all documents and searches.

    Adding a segment therefore leaves existing data unchanged. A document with only out-of-vocabulary words cannot be
    retrieved.
    """

    def _words(self, folder: str) -> Table:
        return Table(
            self.spark,
            f"{folder}/words",
            "term string, vector array<float>, has_company boolean",
        )

    def _embedded_texts(self, folder: str, rows: DataFrame) -> DataFrame:
        word_table = self._words(folder)
        texts = repartition_if_small(
            rows.select("row_id", *self.attributes, self.text), "row_id"
        )
        tokenized = assign_blocks(
            texts.select(
                "row_id", *self.attributes, distinct_words(self.text).alias("words")
            )
        )
        if not word_table.parts():
            word_table.replace(fit_word_vectors(texts, self.text, tokenized))
        return embed(tokenized, word_table.read()).filter(
            is_valid_vector("embedding", WORD_VECTOR_DIM)
        )

    def _embedded_searches(self, folder: str, batch: SearchBatch) -> DataFrame:
        searches = batch.searches.select(
            "search_id", *batch.filters.values(), F.col("terms").alias("words")
        )
        searches = embed(
            assign_blocks(searches.filter(F.size("words") > 0)),
            self._words(folder).read().filter("has_company"),
        )
        return materialize(searches.withColumnRenamed("words", "terms"))


class ConceptIndex(_LearnedEmbeddingIndex):
    """Brute-force index of each document's words and embedding. A batch of searches is scored in one full scan."""

    def search(
        self, batch: SearchBatch, limit: int = 10, all_terms: bool = False
    ) -> DataFrame:
        """Return the nearest documents that pass each search's filters, as two top-``limit`` lists with ``hit_rank``.

        ``other_words`` is true for the list of documents that contain none of the search terms or, with ``all_terms``,
        lack at least one. Keyword search misses these, and exact matches would displace them in a single ranking.
        """
        if unknown := set(batch.filters) - set(self.attributes):
            raise ValueError(
                f"Cannot filter on {sorted(unknown)}; the index has the attributes {self.attributes}."
            )

        lookup_cache = {}

        def matches_term_filter(texts: pa.RecordBatch, search: dict) -> np.ndarray:
            # All searches run against the same record batch consecutively, so build its word lookup only once.
            if lookup_cache.get("texts") is not texts:
                lookup_cache.update(
                    texts=texts, holding=build_membership_lookup(texts["words"])
                )
            term_masks = np.array(
                [lookup_cache["holding"](term) for term in search["terms"]]
            )
            return (
                term_masks.all(axis=0) if all_terms else term_masks.any(axis=0)
            ) != search["other_words"]

        folder = self._builds.current()
        has_embedding = is_valid_vector("embedding", WORD_VECTOR_DIM)
        (documents,) = self._tables(folder)
        texts = documents.read().select(
            *DOCUMENT_KEY, *batch.filters, "words", "embedding"
        )

        all_searches = self._embedded_searches(folder, batch)
        searches = all_searches.filter(has_embedding)
        if not (fallback_searches := all_searches.filter(~has_embedding)).isEmpty():
            searches = searches.unionByName(
                _with_fallback_embeddings(fallback_searches, texts, batch).filter(
                    has_embedding
                )
            )

        group_key = ["search_id", "other_words"]
        search_variants = searches.withColumn(
            "other_words", F.explode(F.lit([False, True]))
        )
        texts = texts.withColumn("words", batch.searched("words"))
        scored = compute_similarities(
            texts, search_variants, batch.filters, limit, matches_term_filter, group_key
        )
        ranked = top_per_group(
            scored,
            group_key,
            ranking_order("cosine_similarity", *DOCUMENT_KEY),
            limit,
            "hit_rank",
        )
        return ranked.select(*group_key, "hit_rank", *DOCUMENT_KEY, "cosine_similarity")

    def _tables(self, folder: str) -> tuple[Table]:
        columns = [
            "row_id bigint",
            string_columns_ddl(self.attributes),
            "words array<string>",
            "embedding array<float>",
        ]
        return (
            Table(
                self.spark,
                f"{folder}/vectors",
                ", ".join(filter(None, columns)),
                "segment",
            ),
        )

    def _store(self, folder: str, rows: DataFrame, segment: int) -> None:
        (documents,) = self._tables(folder)
        documents.put(self._embedded_texts(folder, rows), segment)


class IvfConceptIndex(_LearnedEmbeddingIndex, VectorIndex):
    """Inverted file (IVF) index of the learned embeddings, stored by cell so that a search reads only nearby cells."""

    _extra_columns = {"words": "array<string>"}

    def search_texts(self, batch: SearchBatch, limit: int = 10) -> DataFrame:
        """Return the approximate nearest documents that pass each search's filters, with their ``hit_rank``.

        Hits need not contain the search terms. A search whose terms are all too rare or too new to have context words
        falls back to the mean embedding of the documents containing them, as in :class:`ConceptIndex`. All such
        searches in a batch share one scan of the stored documents. Out-of-vocabulary terms that appear in no document
        are ignored, so a search with only those terms returns no hits.
        """
        self._check_filters(batch.filters)
        folder = self._builds.current()
        has_embedding = is_valid_vector("embedding", WORD_VECTOR_DIM)
        all_searches = self._embedded_searches(folder, batch)
        searches = all_searches.filter(has_embedding)
        if not (fallback_searches := all_searches.filter(~has_embedding)).isEmpty():
            vector_table, _ = self._tables(folder)
            documents = vector_table.read(max(self._segments_in(folder), default=-1))
            texts = documents.select(
                *DOCUMENT_KEY, *batch.filters, "words", "embedding"
            )
            searches = searches.unionByName(
                materialize(
                    _with_fallback_embeddings(fallback_searches, texts, batch)
                ).filter(has_embedding)
            )
        return self._search_in(folder, searches.drop("terms"), batch.filters, limit)

    def _store(self, folder: str, rows: DataFrame, segment: int) -> None:
        super()._store(folder, self._embedded_texts(folder, rows), segment)

    def _copy_refitted(
        self, source_folder: str, folder: str, segments: list[int]
    ) -> None:
        self._words(folder).replace(self._words(source_folder).read())
        super()._copy_refitted(source_folder, folder, segments)


def _with_fallback_embeddings(
    searches: DataFrame, texts: DataFrame, batch: SearchBatch
) -> DataFrame:
    """Set each search's embedding to the mean embedding of the documents containing its terms.

    Used for searches whose terms are all too rare or too new to have context words. If any of the matching documents
    pass the search's filters, only those are averaged.
    """
    search_terms = batch.by_term().join(searches, "search_id", "left_semi")
    matches = batch.pair_terms(
        texts.withColumn("term", F.explode("words")), search_terms
    )
    matches = matches.select(
        "search_id", batch.passes_filters().alias("passes"), "embedding"
    )
    schema = f"{matches.drop('embedding').schema.toNullable().toDDL()}, n bigint, sums array<double>"
    components = matches.mapInArrow(_sum_embeddings, schema).select(
        "search_id", "passes", "n", F.posexplode("sums")
    )
    passing_sum, passing_count = (
        F.sum(F.when(F.col("passes"), F.col(name))) for name in ("col", "n")
    )
    mean = F.coalesce(passing_sum / passing_count, F.sum("col") / F.sum("n"))
    means = (
        components.groupBy("search_id", "pos")
        .agg(mean.cast("float").alias("mean"))
        .groupBy("search_id")
    )
    embeddings = means.agg(
        F.sort_array(F.collect_list(F.struct("pos", "mean")))["mean"].alias("embedding")
    )
    return searches.drop("embedding").join(embeddings, "search_id")


def _sum_embeddings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group each batch by all columns except ``embedding`` and yield the row count ``n`` and element-wise ``sums``."""
    for batch in filter(len, batches):
        keys = batch.drop_columns("embedding")
        group_ids = factorize_columns(keys, keys.column_names)
        order = np.argsort(group_ids, kind="stable")
        boundaries = find_run_boundaries(group_ids[order])
        vectors = np.asarray(pc.list_flatten(batch["embedding"])).reshape(
            len(batch), -1
        )[order]
        sums = np.array(
            [
                group.sum(axis=0, dtype=np.float64)
                for group in np.split(vectors, boundaries[1:-1])
            ]
        )
        group_counts = keys.take(order[boundaries[:-1]]).append_column(
            "n", np.diff(boundaries)
        )
        yield group_counts.append_column("sums", to_list_array(sums))
