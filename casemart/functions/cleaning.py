"""Expressions that clean and parse raw text fields for the star schema."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default dimension member for missing values.
UNSPECIFIED = "Unspecified"


def clean_key(value: Column | str, default: str = UNSPECIFIED) -> Column:
    """Trim spaces and replace null with ``default``. Case, tabs and empty strings are preserved."""
    return F.coalesce(F.trim(value), F.lit(default))


def parse_year(text: Column | str) -> Column:
    """Parse one to nine ASCII digits, optionally padded with spaces, as an integer year; otherwise return null.

    A plain cast would also accept signs, tabs and line breaks, and would fail the job on malformed input.
    """
    digits = F.trim(text)
    return F.when(digits.rlike(r"\A[0-9]{1,9}\z"), digits.try_cast("int"))
