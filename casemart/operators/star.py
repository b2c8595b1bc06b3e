"""Dimensional modelling: detect new members, assign surrogate keys, and map between natural and surrogate keys.

``Members`` maps each dimension to its DataFrame. The operators work for any :class:`~casemart.model.Dimension`.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemart.model import Dimension
from casemart.operators.lookup import lookup_join_all
from casemart.operators.ordering import number_rows_by_group
from casemart.runtime import run_concurrently, union_all

Members = Mapping[Dimension, DataFrame]


def distinct_members(
    cleaned_df: DataFrame, dimensions: Sequence[Dimension]
) -> DataFrame:
    """Return the distinct natural keys of all ``dimensions``, using one scan and one pre-aggregated shuffle.

    The ``dimension`` column identifies each row's dimension, and the other dimensions' columns are null. Keys that
    contain a null are excluded.
    """
    key_columns = _natural_key_columns(dimensions)
    dimension_name = F.coalesce(
        *[
            F.when(
                F.expr(
                    " AND ".join(
                        f"`{column}` IS NOT NULL" for column in dimension.natural_key
                    )
                ),
                dimension.name,
            )
            for dimension in dimensions
        ]
    )
    grouping_sets = [list(dimension.natural_key) for dimension in dimensions]
    members = cleaned_df.groupingSets(grouping_sets, *key_columns).agg(F.count("*"))
    return members.select(dimension_name.alias("dimension"), *key_columns).filter(
        "dimension IS NOT NULL"
    )


def find_new_members(
    cleaned_df: DataFrame,
    dimensions: Sequence[Dimension],
    existing_members: Members | None = None,
) -> dict[Dimension, DataFrame]:
    """Return the members in ``cleaned_df`` that each dimension is missing, omitting dimensions with none.

    Surrogate keys continue from the maximum in ``existing_members`` and are assigned in natural-key order, so the
    assignment is deterministic and existing keys never change.
    """
    members = distinct_members(cleaned_df, dimensions)
    key_columns = _natural_key_columns(dimensions)
    max_keys: dict[str, int] = {}
    if existing_members:
        existing_df = union_all(
            existing_members[dimension].select(
                F.lit(dimension.name).alias("dimension"),
                F.col(dimension.key).alias("key"),
                *dimension.natural_key,
            )
            for dimension in dimensions
        )
        join_key = F.struct(*members.columns)
        new_df = members.join(
            existing_df.select(join_key.alias("stored")),
            join_key == F.col("stored"),
            "left_anti",
        )
        numbered, max_keys = run_concurrently(
            cleaned_df.sparkSession,
            lambda: number_rows_by_group(new_df, "dimension", key_columns),
            lambda: dict(existing_df.groupBy("dimension").max("key").collect()),
        )
    else:
        numbered = number_rows_by_group(members, "dimension", key_columns)
    return {
        dimension: _assign_surrogate_keys(
            numbered[dimension.name], dimension, max_keys.get(dimension.name)
        )
        for dimension in dimensions
        if dimension.name in numbered
    }


def add_surrogate_keys(cleaned_df: DataFrame, members: Members) -> DataFrame:
    """Look up each dimension's surrogate key. Unmatched rows are kept, with a null key for quality checks to flag."""
    lookups = [
        (dim_df.select(dimension.key, *dimension.natural_key), dimension.natural_key)
        for dimension, dim_df in members.items()
    ]
    return lookup_join_all(cleaned_df, lookups, "left")


def join_dimensions(
    facts: DataFrame, members: Members, columns: Iterable[str]
) -> DataFrame:
    """Add the requested dimension ``columns`` to the facts with a star join, reading only the dimensions needed."""
    requested_columns = list(columns)
    lookups = []
    for dimension, dim_df in members.items():
        if dim_columns := [
            column for column in dim_df.columns if column in requested_columns
        ]:
            lookups.append(
                (dim_df.select(dimension.key, *dim_columns), [dimension.key])
            )
    return lookup_join_all(facts, lookups)


def union_dimensions(members: Members) -> DataFrame:
    """Union the stored dimensions as ``dimension``, ``value_1``, ``value_2``, ``surrogate_key`` and ``load_no``."""
    return union_all(
        dim_df.select(
            F.lit(dimension.name).alias("dimension"),
            *[
                F.col(column).cast("string").alias(f"value_{n}")
                for n, column in enumerate(dimension.natural_key, 1)
            ],
            F.col(dimension.key).alias("surrogate_key"),
            "load_no",
        )
        for dimension, dim_df in members.items()
    )


def get_latest_members(members: Members, limits: Mapping[Dimension, int]) -> DataFrame:
    """Return the union of each dimension's top ``limits[dimension]`` members by descending surrogate key."""
    return union_dimensions(
        {
            dimension: members[dimension].orderBy(F.desc(dimension.key)).limit(n)
            for dimension, n in limits.items()
        }
    )


def _natural_key_columns(dimensions: Sequence[Dimension]) -> list[str]:
    return [column for dimension in dimensions for column in dimension.natural_key]


def _assign_surrogate_keys(
    numbered_df: DataFrame, dimension: Dimension, max_key: int | None
) -> DataFrame:
    start_key = dimension.first_key if max_key is None else max_key + dimension.key_step
    surrogate_key = (F.col("row_no") - 1) * dimension.key_step + start_key
    dim_df = numbered_df.select(
        surrogate_key.alias(dimension.key), *dimension.natural_key
    )
    return (
        dim_df.withColumns(dimension.derive(*dimension.natural_key))
        if dimension.derive
        else dim_df
    )
