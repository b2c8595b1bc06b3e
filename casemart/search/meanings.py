"""Word and text embeddings learned from the corpus alone, for use when no external model is available.

Words used in similar cases share context words: a condition co-occurs with its symptoms and treatments, whichever
name it appears under. The sparse co-occurrence matrix, weighted by shifted pointwise mutual information (Levy and
Goldberg, NeurIPS 2014), is reduced by a random projection (Achlioptas, 2003). Unlike projecting onto the leading
eigenvectors, this keeps thousands of rare conditions distinct. No task holds the whole vocabulary, so there is no
limit on its size.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemart.batches import to_list_array, get_parent_indices
from casemart.functions.text import tokens
from casemart.operators.lookup import lookup_join_all
from casemart.runtime import materialize
from casemart.search.meetings import count_cooccurrences

# Two 64-bit hashes of a word provide one random sign per dimension.
WORD_VECTOR_DIM = 128

# Co-occurrence within a sentence mostly reflects phrasing, so only cross-sentence pairs are counted. The window is
# limited to this many distinct words so that the cost per word does not grow with text length.
CONTEXT_WINDOW = 64

# A pair is kept if its count, minus COUNT_DISCOUNT standard deviations, exceeds MIN_LIFT times the count expected by
# chance.
COUNT_DISCOUNT = 1.5
MIN_LIFT = 2.0

# A word with no context words is its own context. The low weight matters only in texts made up of such words.
ISOLATED_WORD_WEIGHT = 0.01

# Each task sums word vectors for about this many texts at a time, and sorts about this many blocks.
TEXTS_PER_BLOCK = 4_000
BLOCKS_PER_TASK = 16


def distinct_words(text: str) -> Column:
    """Return the distinct tokens of a text in order of first occurrence, or an empty array for null."""
    return F.array_distinct(tokens(F.coalesce(text, F.lit(""))))


def assign_blocks(texts: DataFrame) -> DataFrame:
    """Materialize ``texts`` with a ``block`` id shared by adjacent rows, so a block's words deduplicate locally."""
    return materialize(
        texts.withColumn(
            "block", F.expr(f"monotonically_increasing_id() div {TEXTS_PER_BLOCK}")
        )
    )


def fit_word_vectors(
    texts: DataFrame, text: str, tokenized: DataFrame | None = None
) -> DataFrame:
    """Fit a ``vector`` for each ``term`` that appears in more than one row of the column ``text``.

    ``has_company`` indicates whether the term has any context words. ``tokenized`` optionally supplies precomputed
    :func:`distinct_words` in a ``words`` column.
    """
    tokenized = (
        texts.select(distinct_words(text).alias("words"))
        if tokenized is None
        else tokenized
    )
    doc_frequencies = materialize(
        tokenized.select(F.explode_outer("words").alias("term")).groupBy("term").count()
    ).dropna()
    pairs, totals = count_cooccurrences(
        texts, text, doc_frequencies, CONTEXT_WINDOW, COUNT_DISCOUNT, MIN_LIFT
    )
    pairs = pairs.selectExpr("stack(2, a, b, b, a) AS (word, other)", "count")

    (total_cooccurrences,) = totals.agg(F.sum("total")).first()
    lookups = [(totals, ["word"]), (totals.toDF("other", "other_total"), ["other"])]
    discounted_count = F.col("count") - COUNT_DISCOUNT * F.sqrt("count")
    frequent_pairs = pairs.filter(discounted_count > 0).withColumn(
        "pair", F.struct("word", "other")
    )
    lift = (
        discounted_count
        * (total_cooccurrences or 0)
        / F.col("total")
        / F.col("other_total")
        / MIN_LIFT
    )
    contexts = (
        lookup_join_all(frequent_pairs, lookups, spread_by="pair")
        .filter(lift > 1)
        .groupBy("word")
    )
    contexts = contexts.agg(
        F.sort_array(F.collect_list(_context_word_struct(F.log(lift), "other"))).alias(
            "company"
        )
    )

    idf = F.log((1 + tokenized.count()) / F.col("count"))
    vocabulary = (
        doc_frequencies.filter("count > 1")
        .withColumn("word", F.xxhash64("term"))
        .join(contexts, "word", "left")
    )
    context = F.coalesce(
        "company", F.array(_context_word_struct(F.lit(ISOLATED_WORD_WEIGHT), "word"))
    )
    vector = F.arrow_udf(_apply_random_projection, "array<float>")(context, idf)
    return vocabulary.select(
        "term", vector.alias("vector"), F.isnotnull("company").alias("has_company")
    )


def embed(texts: DataFrame, vectors: DataFrame) -> DataFrame:
    """Add an ``embedding`` column with the sum of the ``vectors`` of each text's ``words``, or zero if none has one.

    ``texts`` must come from :func:`assign_blocks`. Each block is joined to the vectors of its distinct words, so a
    frequent word's vector is shuffled only once per block.
    """

    def embed_block(block: pa.Table, block_vectors: pa.Table) -> pa.Table:
        words = block["words"].combine_chunks()
        term_indices = (
            pc.index_in(pc.list_flatten(words), block_vectors["term"])
            .fill_null(-1)
            .to_numpy()
        )
        row_indices, term_indices = (
            get_parent_indices(words)[term_indices >= 0],
            term_indices[term_indices >= 0],
        )
        matrix = np.asarray(
            pc.list_flatten(block_vectors["vector"]), np.float64
        ).reshape(-1, WORD_VECTOR_DIM)
        boundaries = row_indices.searchsorted(np.arange(len(block) + 1)).tolist()
        sums = [
            np.add.reduce(matrix.take(term_indices[start:stop], axis=0))
            for start, stop in pairwise(boundaries)
        ]
        return block.drop_columns("block").append_column(
            "embedding", to_list_array(np.array(sums, np.float32))
        )

    num_blocks = 1 + texts.count() // TEXTS_PER_BLOCK
    num_partitions = max(
        min(num_blocks, texts.sparkSession.sparkContext.defaultParallelism),
        num_blocks // BLOCKS_PER_TASK,
    )
    block_terms = texts.select(
        F.col("block").alias("for_block"), F.explode("words").alias("term")
    ).distinct()
    vectors_by_block = (
        block_terms.join(vectors, "term")
        .repartition(num_partitions, "for_block")
        .groupBy("for_block")
    )
    schema = (
        f"{texts.drop('block').schema.toNullable().toDDL()}, embedding array<float>"
    )
    return (
        texts.repartition(num_partitions, "block")
        .groupBy("block")
        .cogroup(vectors_by_block)
        .applyInArrow(embed_block, schema)
    )


def _context_word_struct(weight: Column, word: str) -> Column:
    return F.struct(
        weight.alias("weight"),
        F.col(word).alias("signs"),
        F.xxhash64(word).alias("more_signs"),
    )


def _apply_random_projection(companies: pa.Array, scales: pa.Array) -> pa.Array:
    weights, *hashes = (
        field.to_numpy() for field in pc.list_flatten(companies).flatten()
    )
    row_indices = get_parent_indices(companies)
    signs = (2 * (bits >> shift & 1) - 1 for bits in hashes for shift in range(64))
    sums = np.column_stack(
        [np.bincount(row_indices, weights * sign, len(companies)) for sign in signs]
    )
    return to_list_array((sums * scales.to_numpy()[:, None]).astype(np.float32))
