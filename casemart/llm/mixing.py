"""Mix the sources of a corpus to target weights using systematic sampling (Madow, 1949)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemart.functions.hashing import digest
from casemart.llm.bloom import bloom_filter_join
from casemart.llm.prefix_sums import add_group_row_index, prefix_sums
from casemart.operators.lookup import lookup_join
from casemart.operators.ordering import number_rows
from casemart.runtime import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Fixed-point scale for expected copy counts. Integer arithmetic keeps the sample independent of summation order.
_UNIT = 1 << 22


def assign_cyclic_weights(
    documents: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``weight_cycle``, in code point order with null last."""
    sources = documents.select("source", F.isnull("source").alias("unnamed")).distinct()
    cycle_index = F.pmod(F.col("row_no") - 1, F.lit(len(weight_cycle))).cast("int")
    weight = F.array(*(F.lit(float(value)) for value in weight_cycle))[cycle_index]
    return number_rows(sources, ["unnamed", "source"]).select(
        "source", weight.alias("weight")
    )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    fraction: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies to sample of each row in ``documents`` (``doc_id``, ``source``, ``text``).

    A budget of ``fraction`` times the total word count is allocated by ``weights`` (``source``, ``weight``). Each target
    is capped at ``max_copies`` times its source's word count, and the excess is redistributed by weight. Within a
    source, the cumulative expected copy counts define consecutive intervals from one random offset, and a document is
    sampled once per integer its interval crosses. Documents are sorted by size, so a source deviates from its target
    by less than its largest document.

    Returns one row per input row: ``doc_id``, ``source``, ``size`` in words, ``source_size``, the source's ``target``,
    ``copies``, ``taken`` (sampled words), and ``row_key``, the join key for :func:`apply_mix`. The result is
    deterministic for a given ``seed`` regardless of partitioning. Null text counts as zero words, a null source forms
    its own group, and sources without a positive weight are not sampled. Duplicate rows and rows with null ids are
    treated as ordinary documents.
    """
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )
    doc_sizes = documents.select(
        "doc_id", "source", word_count.alias("size"), _row_key().alias("row_key")
    )
    # The serial is only a tiebreaker, so that many identical rows can be split across range partitions.
    doc_sizes = materialize(
        doc_sizes.withColumn("serial", F.monotonically_increasing_id())
    )
    doc_sizes = doc_sizes.withColumn("source_key", _source_key())
    targets = materialize(
        _compute_source_targets(doc_sizes, weights, fraction, max_copies)
    )

    sampling_rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    expected_df = lookup_join(
        doc_sizes, targets, ["source_key"], spread_by="serial"
    ).withColumns(
        {
            "expected": F.round(sampling_rate * _UNIT).cast("bigint"),
            "lot": F.xxhash64(F.lit(seed), "row_key"),
        }
    )
    cumulative_df = prefix_sums(
        expected_df, "source_key", ["size", "lot", "serial"], "expected", "before"
    )

    start = F.pmod(
        F.col("before") + F.pmod(F.xxhash64(F.lit(seed), "source_key"), F.lit(_UNIT)),
        F.lit(_UNIT),
    )
    copies = F.floor((start + F.col("expected")) / _UNIT)
    sampled_words = (copies * F.col("size")).alias("taken")
    return cumulative_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        copies.cast("int").alias("copies"),
        "source",
        "row_key",
    )


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``documents``, unchanged, according to the copy counts from :func:`plan_mix`.

    A Bloom filter prunes unsampled documents before the join. Rows with the same id, source and text split their
    copies evenly, without having to be shuffled to a single task.
    """
    copy_counts = plan.groupBy(F.col("row_key").alias("_mix_key")).agg(
        F.sum("copies").alias("_mix_copies"), F.count("*").alias("_mix_rows")
    )
    copy_counts = materialize(copy_counts.filter("_mix_copies > 0"))
    keyed_df = documents.drop("_mix_serial", "_mix_place").withColumn(
        "_mix_key", _row_key()
    )
    sampled_df = bloom_filter_join(
        keyed_df, copy_counts.filter("_mix_rows = 1"), ["_mix_key"], "inner"
    )
    if not (duplicate_keys := copy_counts.filter("_mix_rows > 1")).isEmpty():
        sampled_df = sampled_df.unionByName(
            _distribute_copies(
                bloom_filter_join(keyed_df, duplicate_keys, ["_mix_key"], "inner")
            )
        )
    repeats = F.array_repeat(F.lit(0), F.col("_mix_copies").cast("int"))
    return sampled_df.withColumn("_mix_rows", F.explode(repeats)).drop(
        *copy_counts.columns
    )


def _distribute_copies(df: DataFrame) -> DataFrame:
    df = materialize(df.withColumn("_mix_serial", F.monotonically_increasing_id()))
    row_indices = add_group_row_index(
        df.select("_mix_key", "_mix_serial"), "_mix_key", ["_mix_serial"], "_mix_place"
    )
    indexed_df = df.join(row_indices.drop("_mix_key"), "_mix_serial")
    copies_per_row = F.expr("(_mix_copies + _mix_place) div _mix_rows")
    return indexed_df.withColumn("_mix_copies", copies_per_row).drop(
        "_mix_serial", "_mix_place"
    )


def _row_key() -> Column:
    return F.struct(*digest("doc_id", _source_key(), F.isnull("text"), "text"))


def _source_key() -> Column:
    """Return a null-safe join key for ``source``."""
    return F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, fraction: float, max_copies: int
) -> DataFrame:
    """Compute targets by water-filling: raise words per unit weight until uncapped sources use the remaining budget."""
    weights_by_source = weights.filter("weight > 0").groupBy(
        _source_key().alias("source_key")
    )
    source_sizes = doc_sizes.groupBy("source_key").agg(
        F.sum("size").alias("source_size")
    )
    sources = materialize(
        source_sizes.join(
            weights_by_source.agg(F.max("weight").alias("weight")), "source_key", "left"
        )
    )
    weight = F.coalesce(F.col("weight").cast("double"), F.lit(0.0))
    limit = F.col("source_size") * max_copies

    level = 0.0
    while True:
        is_capped = limit <= weight * level
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, limit).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or (next_level := (fraction * total_words - capped_words) / uncapped_weight)
            <= level
        ):
            return sources.select(
                "source_key",
                "source_size",
                F.least(weight * level, limit).alias("target"),
            )
        level = next_level
