"""Tests for value drift between loads and review versioning, using synthetic rows."""

from casemart.model import REVIEW_FIELDS, string_columns_ddl
from casemart.operators.changes import review_versions, value_drift
from casemart.runtime import create_local_df
from tests.support import assert_same_rows, collect_sorted_rows


def test_drift_measures_distribution_shift_from_previous_load(spark, as_if_large):
    loads = {
        1: ["F", "F", "M", "M"],
        2: ["F", "M"],
        4: ["F", None, None, None],
        5: ["1", "2"],
    }
    df = create_local_df(
        spark,
        [(n, value) for n, values in loads.items() for value in values],
        "load_no int, gender string",
    )
    expected = [
        (2, "gender", 2, 0, 0, 0.0, "F", 0.0),
        (4, "gender", 4, 1, 3, 0.75, None, 0.75),
        (5, "gender", 2, 2, 2, 1.0, "1", 0.5),
    ]
    assert_same_rows(value_drift(df, ["gender"]).collect(), expected)


def test_creates_new_version_only_when_fields_change(spark, as_if_large):
    def make_row(load_no: int, row_id: int, **overrides: str | None) -> tuple:
        fields = (
            dict.fromkeys(REVIEW_FIELDS, "same")
            | {"report_year": "2016", "findings": None}
            | overrides
        )
        return load_no, row_id, *fields.values()

    rows = [
        make_row(0, 1),
        make_row(1, 2, determination=" same ", report_year="02016"),
        make_row(2, 3, age_range="superseded in its load"),
        make_row(2, 4, determination="other", findings=""),
        make_row(3, 5, report_year="unusable"),
        make_row(3, 6, reference_id=None),
        make_row(4, 7),
    ]
    versions_df = review_versions(
        create_local_df(
            spark,
            rows,
            f"load_no int, row_id bigint, {string_columns_ddl(REVIEW_FIELDS)}",
        )
    )
    assert collect_sorted_rows(
        versions_df,
        "version_no",
        "row_id",
        "valid_from_load",
        "valid_until_load",
        "changed_fields",
    ) == [
        (1, 1, 0, 2, None),
        (2, 4, 2, 4, "determination,findings"),
        (3, 7, 4, None, "determination,findings"),
    ]
