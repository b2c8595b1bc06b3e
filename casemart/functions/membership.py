"""Membership tests against large lists of values.

``Column.isin`` makes separate JVM calls for each value, at about a millisecond per value. These helpers send the
whole list in one SQL expression. Spark converts either form to a hash set and pushes the predicate down to Parquet.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_in(column: str, values: Iterable[str | int]) -> Column:
    """Return whether the value of ``column`` is in ``values``."""
    return F.expr(_build_in_predicate(f"`{column}`", values))


def filter_array_by_values(column: str, values: Iterable[str | int]) -> Column:
    """Filter the array ``column`` to the elements in ``values``, preserving duplicates."""
    return F.expr(
        f"filter(`{column}`, element -> {_build_in_predicate('element', values)})"
    )


def _build_in_predicate(expr: str, values: Iterable[str | int]) -> str:
    literals = ", ".join(map(_to_sql_literal, values))
    return f"{expr} IN ({literals})" if literals else "false"


def _to_sql_literal(value: str | int) -> str:
    if not isinstance(value, str):
        return str(int(value))
    # Hex-encode strings with special characters to prevent SQL injection.
    return (
        f"'{value}'"
        if re.fullmatch(r"[\w.-]*", value)
        else f"CAST(X'{value.encode().hex()}' AS STRING)"
    )
