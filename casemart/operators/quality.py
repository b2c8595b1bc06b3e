"""Data quality checks. Parquet does not enforce constraints, so each check reports the violations instead."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemart.functions.cleaning import parse_year
from casemart.model import Dimension
from casemart.operators.star import Members
from casemart.runtime import union_all
from casemart.sources.csv_files import CORRUPT_RECORD_COLUMN


def id_uniqueness(reviews: DataFrame) -> DataFrame:
    """Return one row comparing the row count with the exact distinct id count. A null id counts as a duplicate."""
    row_count = F.count("*")
    distinct_count = F.count_distinct("reference_id")
    return reviews.agg(
        F.lit("Reference_ID Uniqueness Check").alias("check_name"),
        row_count.alias("total_records"),
        distinct_count.alias("unique_reference_ids"),
        (row_count - distinct_count).alias("duplicates"),
    )


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``table_name`` and ``row_count`` of each table, including empty ones."""
    return union_all(
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )


def count_null_keys(facts: DataFrame, dimensions: Iterable[Dimension]) -> DataFrame:
    """Return an ``issue`` label and the null count (``num_rows``) for each foreign key."""
    counts = {
        f"NULL {dimension.name.capitalize()}_SK": [
            F.count_if(F.isnull(dimension.key)).alias("num_rows")
        ]
        for dimension in dimensions
    }
    return _aggregate_to_rows(facts, "issue", counts)


def find_orphan_keys(facts: DataFrame, members: Members) -> DataFrame:
    """Count facts with no dimension row (``orphan_rows``) and their distinct ``missing_keys``, per ``foreign_key``.

    Facts are aggregated by key before the join, so hot keys do not cause skew.
    """

    def label_key(dimension: Dimension) -> list[Column]:
        return [
            F.lit(dimension.key).alias("foreign_key"),
            F.col(dimension.key).alias("key"),
        ]

    foreign_keys = facts.select(
        F.inline(F.array(*[F.struct(*label_key(dimension)) for dimension in members]))
    )
    key_counts = (
        foreign_keys.filter("key IS NOT NULL").groupBy("foreign_key", "key").count()
    )
    dimension_keys = union_all(
        df.select(*label_key(dimension)) for dimension, df in members.items()
    )
    orphans = key_counts.join(dimension_keys, ["foreign_key", "key"], "left_anti")

    def count_orphans(key: str) -> list[Column]:
        matches_key = F.col("foreign_key") == key
        return [
            F.coalesce(F.sum(F.when(matches_key, F.col("count"))), F.lit(0)).alias(
                "orphan_rows"
            ),
            F.count_if(matches_key).alias("missing_keys"),
        ]

    return _aggregate_to_rows(
        orphans,
        "foreign_key",
        {dimension.key: count_orphans(dimension.key) for dimension in members},
    )


def find_duplicate_keys(facts: DataFrame, members: Members) -> DataFrame:
    """Return the values that violate a primary key or unique constraint of the star schema; empty if none do.

    Checks the fact table's ``reference_id`` and every dimension's surrogate and natural key. Each row contains
    ``table_name``, ``key_columns``, the values as ``value_1`` and ``value_2``, and their ``num_rows``.
    """
    constraints = [("fact", facts, [["reference_id"]])] + [
        (dimension.table_name, df, [[dimension.key], dimension.natural_key])
        for dimension, df in members.items()
    ]
    max_key_width = max(2, *(len(key) for _, _, keys in constraints for key in keys))

    def build_key_struct(key_cols: Sequence[str]) -> Column:
        values = [
            *map(F.col, key_cols),
            *[F.lit(None)] * (max_key_width - len(key_cols)),
        ]
        return F.struct(
            F.lit(", ".join(key_cols)).alias("key_columns"),
            *[
                value.cast("string").alias(f"value_{n}")
                for n, value in enumerate(values, 1)
            ],
        )

    key_values = union_all(
        df.select(
            F.lit(name).alias("table_name"),
            F.inline(F.array(*map(build_key_struct, keys))),
        )
        for name, df, keys in constraints
    )
    return (
        key_values.groupBy(*key_values.columns)
        .agg(F.count("*").alias("num_rows"))
        .filter("num_rows > 1")
    )


def check_column_constraints(
    df: DataFrame, length_limits: Mapping[str, int]
) -> DataFrame:
    """Report each column's ``null_rows``, ``too_long_rows`` (over its character limit) and ``max_length``."""
    aggregates = {
        name: [
            F.lit(limit).alias("length_limit"),
            F.count_if(F.isnull(name)).alias("null_rows"),
            F.count_if(F.col(name) > limit).alias("too_long_rows"),
            F.max(name).alias("max_length"),
        ]
        for name, limit in length_limits.items()
    }
    return _aggregate_to_rows(
        df.select(*[F.length(name).alias(name) for name in length_limits]),
        "column_name",
        aggregates,
    )


def file_defects(files: DataFrame, records: DataFrame) -> DataFrame:
    """Report the number of ``uploads`` and the per-upload record and defect counts for each ``file_name`` in ``files``.

    ``records`` covers all uploads. Uploads with the same name are identical, so the counts are divided by the number
    of uploads, which avoids shuffling the record text to deduplicate it.
    """
    is_well_formed = F.col(CORRUPT_RECORD_COLUMN).isNull()
    flags = {
        "num_records": F.lit(True),
        "malformed_records": ~is_well_formed,
        "null_ids": is_well_formed & F.isnull("reference_id"),
        "unusable_years": is_well_formed & F.isnull(parse_year("report_year")),
    }
    uploads = files.select("file_name", F.lit(True).alias("is_upload"))
    flagged_df = records.select(
        "file_name", *[flag.alias(name) for name, flag in flags.items()]
    )
    counts = [
        F.expr(f"count_if({name}) DIV count_if(is_upload)").alias(name)
        for name in flags
    ]
    return (
        union_all([uploads, flagged_df])
        .groupBy("file_name")
        .agg(F.count_if("is_upload").alias("uploads"), *counts)
    )


def _aggregate_to_rows(
    df: DataFrame, label_col: str, aggregates: Mapping[str, Sequence[Column]]
) -> DataFrame:
    """Compute all ``aggregates`` in a single scan and return one labelled row per entry, even if ``df`` is empty."""
    results = F.array(
        *[
            F.struct(F.lit(name).alias(label_col), *columns)
            for name, columns in aggregates.items()
        ]
    )
    return df.agg(results.alias("results")).select(F.inline("results"))
