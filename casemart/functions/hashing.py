"""Fixed-size hash digests of long values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DIGEST_COLUMNS = ["digest_high", "digest_low"]


def digest(*values: Column | str) -> list[Column]:
    """Hash ``values`` to 128 bits, split across the two :data:`DIGEST_COLUMNS`. Numeric keys sort and group fastest."""
    return [F.xxhash64(F.lit(name), *values).alias(name) for name in DIGEST_COLUMNS]
