"""Publish plain Parquet copies of the raw table, the star schema and the reports at stable paths.

Any Spark session or other Parquet reader can read ``<root>/published/<table>`` without this library. Incrementally
loaded tables have one ``load_no=N`` partition per load, so publishing copies only new or changed loads. Each folder
is written to a staging path and then renamed into place. The previous version is kept under ``_retired``.
"""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame

from casemart.plans.warehouse import Warehouse
from casemart.runtime import run_concurrently
from casemart.sources.folders import Folder
from casemart.sources.tables import Table

# Each published folder contains an empty marker file named with this prefix followed by the source version.
_VERSION_PREFIX = "_version-"


def published_paths(warehouse: Warehouse) -> dict[str, str]:
    """Return the published path of each of the ten tables, keyed by table name."""
    return {name: f"{warehouse.root}/published/{name}" for name in _tables(warehouse)}


def publish(warehouse: Warehouse) -> None:
    """Publish all tables up to the last load included in the reports. Subsequent loads republish automatically.

    This is idempotent: rerunning it never duplicates rows, skips up-to-date data and completes an interrupted run.
    """
    folder = _folder(warehouse)
    through = max(warehouse.audits.parts(), default=-1)
    tasks = [
        partial(_publish_table, folder, name, table, through)
        for name, table in _tables(warehouse).items()
    ]
    run_concurrently(warehouse.spark, *tasks)


def republish(warehouse: Warehouse) -> None:
    """Publish only if the warehouse has been published before."""
    if _folder(warehouse).find("*"):
        publish(warehouse)


def unused_folders(warehouse: Warehouse) -> list[str]:
    """Return the paths of published folders that have been superseded by newer versions."""
    folder = _folder(warehouse)
    return [f"{folder.path}/{name}" for name in folder.find("_retired/*")]


def _folder(warehouse: Warehouse) -> Folder:
    return Folder(warehouse.spark, f"{warehouse.root}/published")


def _tables(warehouse: Warehouse) -> dict[str, Table]:
    dimensions = {
        dimension.table_name: table for dimension, table in warehouse.dimensions.items()
    }
    reports = {report.name: table for report, table in warehouse.reports.items()}
    return {"raw": warehouse.raw, "fact": warehouse.fact, **dimensions, **reports}


def _publish_table(folder: Folder, name: str, table: Table, through: int) -> None:
    versions = table.versions()
    if not table.part_column:
        version = "-".join(versions.values())
        if not folder.find(f"{name}/{_VERSION_PREFIX}{version}"):
            _stage_and_swap(folder, name, table.read(), version)
        return

    # An empty table still gets one partition so that readers can infer its schema.
    target_versions = {
        load_no: version for load_no, version in versions.items() if load_no <= through
    } or {0: ""}
    existing_markers = set(folder.find(f"{name}/load_no=*/{_VERSION_PREFIX}*"))
    for stale_path in set(folder.find(f"{name}/load_no=*")) - {
        f"{name}/load_no={load_no}" for load_no in target_versions
    }:
        _move_to_retired(folder, stale_path)
    for load_no, version in sorted(target_versions.items()):
        if (
            f"{name}/load_no={load_no}/{_VERSION_PREFIX}{version}"
            not in existing_markers
        ):
            df = table.read_part(load_no).drop("load_no")
            _stage_and_swap(
                folder,
                f"{name}/load_no={load_no}",
                df if version else df.limit(0),
                version,
            )


def _stage_and_swap(
    folder: Folder, target_path: str, df: DataFrame, version: str
) -> None:
    staging_path = f"_staged/{uuid.uuid4().hex}"
    df.write.parquet(f"{folder.path}/{staging_path}")
    folder.mark(f"{staging_path}/{_VERSION_PREFIX}{version}")
    if folder.find(target_path):
        _move_to_retired(folder, target_path)
    folder.rename(staging_path, target_path)


def _move_to_retired(folder: Folder, path: str) -> None:
    folder.rename(path, f"_retired/{path.replace('/', '-')}-{uuid.uuid4().hex}")
