"""Approximate aggregations using mergeable sketches, for cases where an exact result would shuffle most of the data."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casemart.batches import tokenize_batch
from casemart.runtime import materialize

# HyperLogLog with 2 ** 16 registers has a standard error of 0.4% and takes at most 64 KB.
ID_SKETCH_BITS = 16

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def build_id_sketch(load_df: DataFrame) -> DataFrame:
    """Return one row with the load's ``num_records`` and a HyperLogLog sketch of its distinct non-null ``ids``."""
    # Hash the ids first: the sketch would skip the empty string, which is a valid id.
    id_hash = F.when(F.isnotnull("reference_id"), F.xxhash64("reference_id"))
    return load_df.agg(
        F.count("*").alias("num_records"),
        F.hll_sketch_agg(id_hash, ID_SKETCH_BITS).alias("ids"),
    )


def estimate_cumulative_distinct_ids(sketches: DataFrame) -> DataFrame:
    """Estimate per-load and cumulative distinct ids from one sketch per ``load_no``, with a running record count."""
    running_window = Window.orderBy("load_no").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return sketches.select(
        "load_no",
        F.sum("num_records").over(running_window).alias("total_records"),
        F.hll_sketch_estimate("ids").alias("load_ids"),
        F.hll_sketch_estimate(F.hll_union_agg("ids").over(running_window)).alias(
            "total_ids"
        ),
    )


def sentiment_quantiles(
    facts: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return the exact ``num_scored`` and approximate ``quantiles`` (always observed values) for each scored group."""
    estimates = F.percentile_approx(
        "sentiment", list(quantiles.values()), QUANTILE_ACCURACY
    )
    groups = facts.groupBy(*keys).agg(
        F.count("sentiment").alias("num_scored"), estimates.alias("estimates")
    )
    quantile_cols = [
        F.col("estimates")[i].alias(name) for i, name in enumerate(quantiles)
    ]
    return groups.filter("num_scored > 0").select(*keys, "num_scored", *quantile_cols)


def frequent_phrases(
    df: DataFrame, text: str = "findings", min_support: float = 0.001
) -> DataFrame:
    """Return each bigram (``phrase``) making up at least ``min_support`` of all bigrams, with its ``occurrences``.

    Uses lossy counting (Manku and Motwani, VLDB 2002). Each batch of texts is counted exactly and emits only the
    bigrams above ``min_support / 8`` of its own total, so the long tail is never shuffled. A batch that omits a bigram
    contributes its threshold to the estimate instead. Counts are therefore never underestimated, and overestimated
    by at most ``min_support / 8`` of the total; a bigram within that margin below the cutoff may also be reported.
    """

    def count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vocab, row_indices, token_ids = tokenize_batch(batch["text"])
            bigram_ids = (token_ids[:-1] * len(vocab) + token_ids[1:])[
                row_indices[:-1] == row_indices[1:]
            ]
            threshold = math.floor(len(bigram_ids) * min_support / 8)
            unique_ids, counts = np.unique(bigram_ids, return_counts=True)
            first, second = np.divmod(unique_ids[counts > threshold], len(vocab))
            phrases = pc.binary_join_element_wise(
                vocab.take(first), vocab.take(second), pa.scalar(" ", vocab.type)
            )
            excess = pa.MapArray.from_arrays(
                [0, len(phrases)], phrases, counts[counts > threshold] - threshold
            )
            yield pa.record_batch(
                {"total": [len(bigram_ids)], "threshold": [threshold], "excess": excess}
            )

    schema = "total bigint, threshold bigint, excess map<string, bigint>"
    sketches = materialize(
        df.select(F.lower(text).alias("text")).mapInArrow(count_bigrams, schema)
    )
    total, threshold_sum = (
        value or 0 for value in sketches.agg(F.sum("total"), F.sum("threshold")).first()
    )
    return (
        sketches.select(F.explode("excess").alias("phrase", "excess"))
        .groupBy("phrase")
        .agg((F.sum("excess") + threshold_sum).alias("occurrences"))
        .filter(F.col("occurrences") / max(total, 1) >= min_support)
    )
