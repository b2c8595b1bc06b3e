"""Join large DataFrames to lookup tables when the join keys may be skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemart.functions.membership import is_in
from casemart.runtime import collect_at_most, fits_broadcast, materialize

# Salt buckets per shuffle partition, so that hash partitioning distributes a hot key evenly.
PIECES_PER_PARTITION = 8

# The Bloom filter is broadcast, so cap it at this many 64-bit words. More keys only raise the false positive rate.
MAX_FILTER_WORDS = 1 << 22
_KEYS_PER_WORD = 4


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    spread_by: str = "row_id",
) -> DataFrame:
    """Equi-join ``df`` to ``lookup_df`` (``inner`` or ``left``) without concentrating a hot key in one task."""
    return lookup_join_all(df, [(lookup_df, on)], how, spread_by)


def lookup_join_all(
    df: DataFrame,
    lookups: Sequence[tuple[DataFrame, Sequence[str]]],
    how: str = "inner",
    spread_by: str = "row_id",
) -> DataFrame:
    """Join ``df`` to several ``(lookup table, join keys)`` pairs, shuffling its rows at most once.

    Tables within the session's broadcast threshold are broadcast. For the others, ``df`` is salted with a hash
    of the ``spread_by`` column. The distinct salted keys are joined to the tables, and the result is joined back to
    ``df``. This spreads a hot key across all tasks without replicating the lookup rows of rare keys.
    """
    small_lookups, large_lookups = [], []
    for lookup_df, on in lookups:
        (small_lookups if fits_broadcast(lookup_df) else large_lookups).append(
            (lookup_df, list(on))
        )
    if large_lookups:
        df = _salted_join(df, large_lookups, how, spread_by)
    for lookup_df, on in small_lookups:
        df = df.join(F.broadcast(lookup_df), on, how)
    return df


def filter_by_keys(
    df: DataFrame, keys: DataFrame, key_col: str, max_inline_keys: int = 0
) -> DataFrame:
    """Filter a large ``df`` to the rows whose ``key_col`` value appears in ``keys``.

    Up to ``max_inline_keys`` keys are pushed down as a predicate, so Parquet can skip pages of sorted files. If the
    keys are too large to broadcast, a Bloom filter is applied first, so very few non-matching rows are shuffled.
    """
    keys = keys.select(key_col).dropna().distinct()
    if (
        max_inline_keys
        and (key_rows := collect_at_most(keys, max_inline_keys)) is not None
    ):
        return df.filter(is_in(key_col, [value for (value,) in key_rows]))
    if not fits_broadcast(keys):
        keys = materialize(keys)
        word_index = F.pmod(
            F.xxhash64(key_col),
            F.lit(min(1 + keys.count() // _KEYS_PER_WORD, MAX_FILTER_WORDS)),
        )
        mask = F.expr(
            " | ".join(
                f"shiftleft(1L, hash({seed}, `{key_col}`) & 63)" for seed in range(4)
            )
        )
        bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
            F.bit_or(mask).alias("_bits")
        )
        probed_df = df.join(F.broadcast(bloom_filter), word_index == F.col("_word"))
        # Use an inner join because the optimizer would push a semi-join below the filter.
        return (
            probed_df.filter(F.col("_bits").bitwiseAND(mask) == mask)
            .select(*df.columns)
            .join(keys, key_col)
        )
    return df.join(keys, key_col, "left_semi")


def _salted_join(
    df: DataFrame, lookups: list[tuple[DataFrame, list[str]]], how: str, spread_by: str
) -> DataFrame:
    keys = list(dict.fromkeys(key for _, on in lookups for key in on))
    num_salts = PIECES_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    # Struct equality is null-safe, so a null in one table's join key does not drop matches from the other tables.
    salted_df = df.withColumn(
        "_salted",
        F.struct(F.pmod(F.xxhash64(spread_by), F.lit(num_salts)).alias("_salt"), *keys),
    )
    resolved_keys = salted_df.select("_salted.*").distinct()
    for lookup_df, on in lookups:
        resolved_keys = resolved_keys.join(lookup_df, on, how)
    resolved_keys = resolved_keys.withColumn("_salted", F.struct("_salt", *keys)).drop(
        "_salt", *keys
    )
    return salted_df.join(resolved_keys, "_salted", how).drop("_salted")
