"""Silver layer: a star schema with five dimensions and one insert-only fact table.

A full build is equivalent to applying each load in order to empty tables. Surrogate keys are never reassigned and
no step can duplicate a row, so an interrupted load is recovered by rerunning it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemart.model import DESCRIPTIVE_FIELDS, DIMENSIONS, Dimension
from casemart.operators.quality import id_uniqueness, count_null_keys, row_counts
from casemart.operators.reviews import (
    ALREADY_LOADED,
    admitted,
    clean_reviews,
    filter_rejected_rows,
    find_already_loaded_ids,
    validate_load,
)
from casemart.operators.star import Members, add_surrogate_keys, find_new_members
from casemart.plans.warehouse import Warehouse
from casemart.runtime import (
    fits_broadcast,
    create_local_df,
    materialize,
    run_concurrently,
    scratch_scope,
    show,
    union_all,
)


def build(warehouse: Warehouse) -> None:
    """Create or replace the star schema from the raw table, then run the data quality checks."""
    rebuild_star(warehouse)
    run_checks(warehouse, replace=True)


def rebuild_star(warehouse: Warehouse) -> None:
    """Create or replace the dimension, fact and rejects tables from the raw table. Surrogate keys are reset."""
    for i, load_no in enumerate(warehouse.raw.parts() or [0]):
        write_facts_and_rejects(warehouse, load_no, replace=i == 0)


def process_missing_loads(warehouse: Warehouse) -> None:
    """Process the raw loads that are missing from the star schema or only partially loaded."""
    for load_no in warehouse.raw.parts():
        add_load(warehouse, load_no)


def add_load(warehouse: Warehouse, load_no: int) -> None:
    """Add one raw load to the star schema. No-op if it has already been processed."""
    if not warehouse.fact.reaches(load_no):
        write_facts_and_rejects(warehouse, load_no)


def write_facts_and_rejects(
    warehouse: Warehouse, load_no: int, replace: bool = False
) -> None:
    """Write each row of a raw load as a fact or as a reject with a reason, overwriting the load's previous output.

    Facts are written last because their key lookups need the updated dimensions, and they mark the load as complete.
    """
    rows = warehouse.raw.read_part(load_no)
    is_first_load = replace or min(warehouse.fact.parts(), default=load_no) == load_no

    def check_already_loaded() -> DataFrame | None:
        loaded_ids = (
            None
            if is_first_load
            else find_already_loaded_ids(rows, warehouse.fact.read(through=load_no - 1))
        )
        if _can_skip_shuffle(loaded_ids):
            warehouse.rejects.put(
                filter_rejected_rows(validate_load(rows, loaded_ids)), load_no, replace
            )
        return loaded_ids

    with scratch_scope(warehouse.spark):
        update_dimensions = partial(
            extend_dimensions, warehouse, rows, load_no, replace=replace
        )
        loaded_ids, _ = run_concurrently(
            warehouse.spark, check_already_loaded, update_dimensions
        )
        if _can_skip_shuffle(loaded_ids):
            facts = add_surrogate_keys(
                admitted(validate_load(rows, loaded_ids)), warehouse.members()
            )
        else:
            validated_df = materialize(
                add_reject_reasons_and_keys(rows, loaded_ids, warehouse.members())
            )
            warehouse.rejects.put(filter_rejected_rows(validated_df), load_no, replace)
            facts = admitted(validated_df)
        warehouse.fact.put(facts, load_no, replace)


def add_reject_reasons_and_keys(
    rows: DataFrame, loaded_ids: DataFrame, members: Members
) -> DataFrame:
    """Add the reject ``reason`` and the surrogate keys to the raw rows of a large load.

    Both are computed on a narrow projection and materialized, so the text is shuffled only once, on the unique row ID.
    """
    narrow_df = validate_load(
        rows.select("row_id", "reference_id", "report_year", *DESCRIPTIVE_FIELDS),
        loaded_ids,
    )
    keyed_df = add_surrogate_keys(clean_reviews(materialize(narrow_df)), members)
    return rows.join(
        materialize(keyed_df.select("row_id", "reason", *(dim.key for dim in members))),
        "row_id",
    )


def reprocess_rejects(warehouse: Warehouse, load_no: int) -> None:
    """Reprocess a load if a fact that caused one of its rejects was removed, or a previous attempt was interrupted."""
    rejects = warehouse.rejects.read_part(load_no)
    with scratch_scope(warehouse.spark):
        rejected_ids = (
            rejects.filter(F.col("reason") == ALREADY_LOADED)
            .select("reference_id")
            .distinct()
        )
        loaded_ids = find_already_loaded_ids(
            rejected_ids, warehouse.fact.read(through=load_no - 1)
        )
        all_still_loaded = rejected_ids.count() == loaded_ids.count()
    processed_count = rejects.count() + warehouse.fact.read_part(load_no).count()
    if (
        not all_still_loaded
        or processed_count != warehouse.raw.read_part(load_no).count()
    ):
        write_facts_and_rejects(warehouse, load_no)


def extend_dimensions(
    warehouse: Warehouse,
    rows: DataFrame,
    load_no: int,
    dimensions: Sequence[Dimension] = DIMENSIONS,
    replace: bool = False,
) -> None:
    """Insert the new dimension members found in a load's raw ``rows``, whether or not those rows become facts."""
    pending_dims = [
        dim
        for dim in dimensions
        if replace or not warehouse.dimensions[dim].reaches(load_no)
    ]
    if not pending_dims:
        return
    is_first_load = replace or not any(
        warehouse.dimensions[dim].parts() for dim in pending_dims
    )
    with scratch_scope(warehouse.spark):
        new_members = find_new_members(
            clean_reviews(rows),
            pending_dims,
            None if is_first_load else warehouse.members(pending_dims),
        )
        if replace:
            new_members |= {
                dim: create_local_df(warehouse.spark, [], dim.schema)
                for dim in pending_dims - new_members.keys()
            }
        writes = [
            partial(warehouse.dimensions[dim].put, df, load_no, replace)
            for dim, df in new_members.items()
        ]
        run_concurrently(warehouse.spark, *writes)


def run_checks(warehouse: Warehouse, replace: bool = False) -> DataFrame:
    """Check ID uniqueness, row counts and null foreign keys; store the metrics under the latest load and log them."""
    tables = warehouse.star_tables()
    metrics = union_all(
        [
            id_uniqueness(tables["raw"]).unpivot(
                "check_name", None, "subject", "value"
            ),
            row_counts(tables).selectExpr(
                "'Row Counts' AS check_name",
                "table_name AS subject",
                "row_count AS value",
            ),
            count_null_keys(tables["fact"], DIMENSIONS).selectExpr(
                "'Null Foreign Keys' AS check_name",
                "issue AS subject",
                "num_rows AS value",
            ),
        ]
    )
    load_no = max(warehouse.fact.parts(), default=0)
    warehouse.checks.put(metrics.coalesce(1), load_no, replace)
    stored_metrics = warehouse.checks.read_part(load_no)
    show("Quality checks", stored_metrics, limit=100)
    return stored_metrics


def _can_skip_shuffle(loaded_ids: DataFrame | None) -> bool:
    return loaded_ids is None or fits_broadcast(loaded_ids)
