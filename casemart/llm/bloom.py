"""A blocked Bloom filter built from DataFrame operations, and a join that uses it to reduce shuffle volume."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemart.runtime import materialize

# A block is one cache line of eight 64-bit words, and a key sets one bit in each (Putze, Sanders and Singler, 2007).
_WORD_COLUMNS = [f"_bloom_word_{i}" for i in range(8)]
_BLOCK_BYTES = 8 * len(_WORD_COLUMNS)
_BLOCK = "_bloom_block"
_BITS = "_bloom_bits"
_POSSIBLE = "_bloom_possible"


class BlockedBloomFilter:
    """A Bloom filter over the ``keys`` of ``df``, stored as one row of words per block.

    The filter is broadcast, so its size is capped at ``max_bytes``. Exceeding its capacity only raises the false
    positive rate, which is about 0.1% at 16 bits per key.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        bits_per_key: float = 16,
        max_bytes: int = 64 << 20,
    ):
        self._keys = list(keys)
        required_blocks = math.ceil(df.count() * bits_per_key / 8 / _BLOCK_BYTES)
        self._block_count = max(1, min(required_blocks, max_bytes // _BLOCK_BYTES))
        words = [
            F.bit_or(_bit_mask(i)).alias(word) for i, word in enumerate(_WORD_COLUMNS)
        ]
        self._blocks = materialize(self._hashed(df).groupBy(_BLOCK).agg(*words))

    def probe(self, df: DataFrame, output_column: str) -> DataFrame:
        """Add a boolean ``output_column`` to ``df`` that is false only if the row's key is definitely absent."""
        all_set = reduce(
            and_,
            (
                F.col(word).bitwiseAND(_bit_mask(i)) != 0
                for i, word in enumerate(_WORD_COLUMNS)
            ),
        )
        joined_df = self._hashed(df.drop(*_WORD_COLUMNS)).join(
            F.broadcast(self._blocks), _BLOCK, "left"
        )
        return joined_df.withColumn(
            output_column, F.coalesce(all_set, F.lit(False))
        ).drop(_BLOCK, _BITS, *_WORD_COLUMNS)

    def _hashed(self, df: DataFrame) -> DataFrame:
        block_id = F.pmod(F.xxhash64(_BITS), F.lit(self._block_count))
        return df.withColumn(_BITS, F.xxhash64(*self._keys)).withColumn(
            _BLOCK, block_id
        )


def bloom_filter_join(
    left_df: DataFrame,
    right_df: DataFrame,
    on: Sequence[str],
    how: str,
    bits_per_key: float = 16,
) -> DataFrame:
    """Perform an exact ``inner`` or ``left`` join, for when most left rows have no match in the stored ``right_df``.

    Only rows that pass a Bloom filter on the right side's join keys enter the join, which removes false positives.
    Adaptive query execution handles skewed keys among them. Right-side columns replace left ones of the same name.
    """
    right_fields = [field for field in right_df.schema if field.name not in on]
    left_df = left_df.drop(*(field.name for field in right_fields))
    probed_df = BlockedBloomFilter(right_df, on, bits_per_key).probe(left_df, _POSSIBLE)
    joined_df = probed_df.filter(_POSSIBLE).join(right_df, list(on), how)
    if how == "left":
        null_columns = {
            field.name: F.lit(None).cast(field.dataType) for field in right_fields
        }
        joined_df = (
            probed_df.filter(~F.col(_POSSIBLE))
            .withColumns(null_columns)
            .unionByName(joined_df)
        )
    return joined_df.drop(_POSSIBLE)


def _bit_mask(word_index: int) -> Column:
    return F.expr(
        f"shiftleft(1L, int(shiftrightunsigned({_BITS}, {6 * word_index}) & 63))"
    )
