"""Shared test helpers for locating input tables, building synthetic reviews and comparing results with SQL."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from operator import itemgetter
from pathlib import Path
from unittest import mock

import duckdb
from pyspark.sql import DataFrame, SparkSession

from casemart.model import REVIEW_FIELDS, string_columns_ddl
from casemart.runtime import create_local_df
from casemart.sources.tables import Table

DUCKDB_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp",
    "VARCHAR": "string",
}

# This review and all reviews derived from it are synthetic test data.
DEFAULT_REVIEW = {
    "report_year": "2016",
    "diagnosis_category": "Cardiac",
    "diagnosis_sub_category": "Failure",
    "treatment_category": "Surgery",
    "treatment_sub_category": "Bypass",
    "determination": "Upheld",
    "review_type": "Necessity",
    "age_range": "51-64",
    "patient_gender": "Male",
    "findings": "Heart failure. Surgery was necessary.",
    "load_no": 0,
}
REVIEW_SCHEMA = f"row_id bigint, load_no int, {string_columns_ddl(REVIEW_FIELDS)}"

HISTORY_CSV = """c1,c2,c3,c4,c5,c6,c7,c8,c9,c10,c11
MN-1,2016,Cardiac,Failure,Surgery,Bypass,Overturned,Necessity,51-64,Male,"Heart failure, ""severe"".
Surgery was necessary."
MN-2,2016, Cardiac ,Failure,Surgery,Bypass,Upheld,Necessity,51-64,Male,Surgery complications. Not necessary.
MN-3,2001,Cardiac,NULL,Pharmacy,null,Upheld,Experimental,,,""
MN-4,2000,Cardiac,Unspecified,Pharmacy,,Upheld,Experimental,21-30,Female,Unproven.
MN-5,,Ortho,Knee,Surgery,Bypass,Upheld,Necessity,21-30,Female,No year.
MN-6,2005,Ortho,"  ",Surgery,Bypass,Overturned,Necessity,21-30,Female,Effective.
MN-6,2005,Ortho,"  ",Surgery,Bypass,Overturned,Necessity,21-30,Female,Effective.
"""
DELTA_CSV = """c1,c2,c3,c4,c5,c6,c7,c8,c9,c10,c11
SAM-1,2018,Neuro,Spine,Surgery,Fusion,Overturned,Urgent,65+,Female,Neurology advised surgery.
SAM-2,2016,Ortho,,Surgery,Bypass,Upheld,Necessity,51-64,Male,Partial key.
SAM-3,2018,cut short
MN-1,2016,Cardiac,Failure,Surgery,Bypass,Upheld,Necessity,51-64,Male,Resent with a new outcome.
,2016,Cardiac,Failure,Surgery,Bypass,Upheld,Necessity,51-64,Male,No id.
"""


class Interrupted(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def interrupt_write(table_name: str, after: bool = False) -> Iterator[None]:
    """Simulate a crash just before the write to ``table_name``, or just after it if ``after`` is set."""
    original_put = Table.put

    def failing_put(table: Table, *args: object, **kwargs: object) -> None:
        should_fail = table.path.endswith(f"/{table_name}")
        if after or not should_fail:
            original_put(table, *args, **kwargs)
        if should_fail:
            raise Interrupted(table_name)

    with mock.patch.object(Table, "put", failing_put):
        yield


def get_data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def make_reviews(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Build one review per dict of overrides, from ``DEFAULT_REVIEW`` plus a unique ``reference_id`` and ``row_id``."""
    reviews = [
        DEFAULT_REVIEW | {"row_id": n, "reference_id": f"R-{n}"} | override
        for n, override in enumerate(overrides)
    ]
    return create_local_df(
        spark,
        map(itemgetter("row_id", "load_no", *REVIEW_FIELDS), reviews),
        REVIEW_SCHEMA,
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def sort_rows(rows: Iterable[Iterable]) -> list[tuple]:
    """Sort rows by non-float values first, so that floating-point error cannot misalign a comparison."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            (value is None, value) for value in row if not isinstance(value, float)
        ]
        return repr(exact_values), [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual: Iterable[Iterable], expected: Iterable[Iterable]) -> None:
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _values_match(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def run_sql(sql: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.sql(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
    return connection.sql(sql)


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result_df`` has the same column names, types and rows as the DuckDB result of ``sql``."""
    expected = run_sql(sql, data_dir)
    assert result_df.dtypes == [
        (name, DUCKDB_TYPES[str(dtype)])
        for name, dtype in zip(expected.columns, expected.types)
    ]
    assert_same_rows(
        ([_to_naive_utc(value) for value in row] for row in result_df.collect()),
        expected.fetchall(),
    )


def _values_match(a: object, b: object) -> bool:
    both_floats = isinstance(a, float) and isinstance(b, float)
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-11) if both_floats else a == b


def _to_naive_utc(value: object) -> object:
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime)
        else value
    )
