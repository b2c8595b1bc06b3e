"""Expressions that bucket years into calendar periods."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four-year bins are aligned to this year and extend in both directions.
FOUR_YEAR_ORIGIN = 2001


def bucket_start(value: Column, width: int, origin: int = 0) -> Column:
    """Return the lower bound of the ``width``-wide bucket containing ``value``, which may be below ``origin``."""
    return value - F.pmod(value - origin, F.lit(width))


def bucket_label(start: Column, end: Column) -> Column:
    """Format a bucket label such as ``2013-2016``."""
    return F.concat(start.cast("string"), F.lit("-"), end.cast("string"))


def year_periods(year: str) -> dict[str, Column]:
    """Return the decade and four-year bin expressions for the integer column ``year``, keyed by column name."""
    start = bucket_start(F.col(year), 4, FOUR_YEAR_ORIGIN)
    end = start + 3
    return {
        "decade": bucket_start(F.col(year), 10),
        "four_year_bin": bucket_label(start, end),
        "four_year_bin_start": start,
        "four_year_bin_end": end,
    }
