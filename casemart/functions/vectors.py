"""Column expressions for embeddings stored as numeric arrays."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dimension of the embeddings produced by the external text model.
EMBEDDING_SIZE = 32


def is_valid_vector(vector: Column | str, size: int = EMBEDDING_SIZE) -> Column:
    """Return true if ``vector`` has exactly ``size`` finite, non-null elements and is not the zero vector."""
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    # array_contains returns null rather than false if the array contains a null.
    has_no_nan_or_null = ~F.array_contains(vector, F.lit(math.nan).cast("float"))
    return (
        (F.array_size(vector) == size)
        & has_no_nan_or_null
        & (max_abs > 0)
        & (max_abs < math.inf)
    )
