"""Fuzzy matching of spelling variants that split one dimension member into several."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casemart.functions.hashing import DIGEST_COLUMNS, digest
from casemart.operators.components import connected_components
from casemart.operators.lookup import lookup_join
from casemart.runtime import materialize, repartition_if_small


def group_spelling_variants(
    cleaned_df: DataFrame, columns: Mapping[str, str]
) -> DataFrame:
    """Cluster the values in each of ``columns`` that are connected by single-character edits, ignoring case.

    Returns one row per ``dimension`` (a key of ``columns``) and ``spelling``, with ``num_rows``, ``group_size`` and
    ``proposed_spelling``: the most frequent spelling in the group, with ties broken by code point order.
    """
    structs = [
        F.struct(F.lit(name).alias("dimension"), F.col(c).alias("spelling"))
        for name, c in columns.items()
    ]
    unpivoted = cleaned_df.select(F.inline(F.array(*structs)))
    counts = unpivoted.groupBy("dimension", "spelling").agg(
        F.count("*").alias("num_rows")
    )
    spellings = materialize(counts.withColumn("node", F.monotonically_increasing_id()))

    with_components = spellings.join(
        connected_components(_build_edit_distance_edges(spellings)), "node", "left"
    )
    clustered = materialize(
        with_components.withColumn("component", F.coalesce("component", "node"))
    )
    group_stats = clustered.groupBy("component").agg(
        F.min_by("spelling", F.struct(-F.col("num_rows"), "spelling")).alias(
            "proposed_spelling"
        ),
        F.count("*").alias("group_size"),
    )
    return lookup_join(clustered, group_stats, ["component"], spread_by="node").drop(
        "component", "node"
    )


def _build_edit_distance_edges(spellings: DataFrame) -> DataFrame:
    """Build enough edges to connect all spellings within edit distance 1, without pairwise comparison.

    A spelling's *deletion variants* are the spelling itself and each string obtained by deleting one character. Two
    spellings are within edit distance 1 if and only if they share a variant that either equals one of them or comes
    from deleting at the same position in both. For each variant, it is therefore enough to link its spellings to the
    one that matches it exactly, falling back to the lowest node ID with the same deletion position.
    """
    word = F.col("word")
    position = F.col("place")
    no_deletion = 0
    words = repartition_if_small(spellings, "node").select(
        "node", "dimension", F.lower("spelling").alias("word")
    )
    deletions = words.withColumn(
        "place", F.explode(F.sequence(F.lit(no_deletion), F.length(word)))
    )
    # Hash each variant to avoid shuffling a long value once per character.
    variant_hash = digest(
        "dimension", F.concat(F.left(word, position - 1), F.substr(word, position + 1))
    )

    variant_window = Window.partitionBy(*DIGEST_COLUMNS).orderBy("place")
    position_window = variant_window.rangeBetween(Window.currentRow, Window.currentRow)
    exact_match_node = F.first(F.when(position == no_deletion, F.col("node"))).over(
        variant_window
    )
    target = F.coalesce(exact_match_node, F.min("node").over(position_window))
    return deletions.select("node", "place", *variant_hash).select(
        F.col("node").alias("a"), target.alias("b")
    )
