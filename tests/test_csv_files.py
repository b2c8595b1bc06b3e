"""Tests for the CSV readers. The malformed records are synthetic."""

import csv
import io
import os
import random
from unittest import mock

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from casemart.runtime import create_local_df
from casemart.sources import csv_files
from casemart.sources.csv_files import (
    CORRUPT_RECORD_COLUMN,
    NULL_TOKENS,
    CsvFolder,
    parse_csv,
)
from casemart.sources.uploads import write_uploads
from tests.support import sort_rows, collect_sorted_rows

FIELDS = ("a", "b", "c")

values = st.one_of(
    st.sampled_from(["NULL", "null", "Null"]), st.text(' ,"\\\n\t#xé😀', max_size=6)
)
files = st.tuples(
    st.lists(
        st.one_of(
            st.lists(values, min_size=3, max_size=3), st.lists(values, max_size=5)
        ),
        max_size=12,
    ),
    st.sampled_from(["\n", "\r\n"]),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    st.booleans(),
)


def uploads(spark, contents: dict):
    return create_local_df(spark, contents.items(), "file_name string, content string")


def create_file_names_df(spark, *names: str):
    return create_local_df(spark, [(name,) for name in names], "file_name string")


def collect_parsed_records(records) -> list:
    """Return sorted tuples of file name and fields for valid records, and file name only for malformed records."""
    return sort_rows(
        (row.file_name,) if row[CORRUPT_RECORD_COLUMN] is not None else row[:4]
        for row in records
    )


@settings(
    max_examples=10,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=HealthCheck,
)
@given(st.lists(files, min_size=20, max_size=20))
def test_all_readers_round_trip_csv_writer_output(
    spark, tmp_path_factory, configure, examples
):
    contents, expected = {}, []
    for n, (records, newline, quoting, has_trailing_newline) in enumerate(examples):
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator=newline, quoting=quoting).writerows(
            [["any\nheader"], *records]
        )
        contents[f"{n}.csv"] = (
            buffer.getvalue()
            if has_trailing_newline
            else buffer.getvalue().removesuffix(newline)
        )
        for record in filter(None, records):
            fields = [None if value in NULL_TOKENS else value for value in record]
            expected.append(
                (f"{n}.csv", *fields) if len(record) == len(FIELDS) else (f"{n}.csv",)
            )

    landing_dir = str(tmp_path_factory.mktemp("landing"))
    write_uploads(uploads(spark, contents), landing_dir)
    for task_bytes in ("128MB", "23"):
        configure("spark.sql.files.maxPartitionBytes", task_bytes)
        records = CsvFolder(spark, landing_dir, FIELDS).read().collect()
        assert collect_parsed_records(records) == sort_rows(expected) and len(
            {row.row_id for row in records}
        ) == len(records)
    assert collect_parsed_records(
        parse_csv(uploads(spark, contents), FIELDS).collect()
    ) == sort_rows(expected)


def test_all_readers_parse_unescaped_quotes_consistently(spark, tmp_path, configure):
    rng = random.Random(5)
    fragments = ['"', '"', '""', ",", ",", "\n", "\r\n", "a", " ", "1,2,3\n"]
    contents = {f"{n}.csv": "".join(rng.choices(fragments, k=n)) for n in range(60)}
    contents["scar.csv"] = "h\n" + "".join(
        f'{n},a 5" scar,x\n' if n == 3 else f'{n},"a\nb",x\n' for n in range(100)
    )
    write_uploads(uploads(spark, contents), str(tmp_path))

    expected = collect_sorted_rows(parse_csv(uploads(spark, contents), FIELDS))
    assert sum(row[0] == "scar.csv" and row[-1] is None for row in expected) == 100
    for task_bytes in ("128MB", "29"):
        configure("spark.sql.files.maxPartitionBytes", task_bytes)
        assert (
            collect_sorted_rows(
                CsvFolder(spark, str(tmp_path), FIELDS).read().drop("row_id")
            )
            == expected
        )


def test_unclosed_quote_is_split_into_bounded_corrupt_records(
    spark, tmp_path, configure, monkeypatch
):
    configure("spark.sql.files.maxPartitionBytes", "200")
    monkeypatch.setattr(csv_files, "MAX_RECORD_BYTES", 500)
    (tmp_path / "open.csv").write_text('h\n1,2,3\n4,5,"' + "6,7,8\n" * 300)
    records = CsvFolder(spark, str(tmp_path), FIELDS).read().collect()
    corrupt_records = [
        row[CORRUPT_RECORD_COLUMN] for row in records if row[CORRUPT_RECORD_COLUMN]
    ]
    assert [row.a for row in records if not row[CORRUPT_RECORD_COLUMN]] == ["1"]
    assert (
        max(map(len, corrupt_records)) < 500
        and "".join(corrupt_records).count("6,7,8") == 300
    )


def test_filters_files_by_mtime_then_name_above_listing_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_files, "MAX_LISTED_FILES", 1)
    for age, name in enumerate(["young.csv", "a.csv", "b.csv", "unreadable.csv.gz"]):
        (tmp_path / name).write_text("h\n1,2,3")
        os.utime(tmp_path / name, (1e9 - age,) * 2)
    records_df = CsvFolder(spark, str(tmp_path), FIELDS).read(
        create_file_names_df(spark, "a.csv", "b.csv")
    )
    assert collect_sorted_rows(records_df, "file_name") == [("a.csv",), ("b.csv",)]


def test_malformed_record_text_is_preserved_under_column_pruning(spark, tmp_path):
    (tmp_path / "one.csv").write_text('h\n1,2,3\n4,5\n6,7,8,"9\n0"\n')
    malformed_df = (
        CsvFolder(spark, str(tmp_path), FIELDS)
        .read()
        .filter(f"{CORRUPT_RECORD_COLUMN} IS NOT NULL")
    )
    assert collect_sorted_rows(malformed_df, "a", CORRUPT_RECORD_COLUMN) == [
        (None, "4,5"),
        (None, '6,7,8,"9\n0"'),
    ]


@pytest.mark.parametrize("task_bytes", ["128MB", "500KB"])
def test_long_field_is_not_truncated(spark, tmp_path, configure, task_bytes):
    configure("spark.sql.files.maxPartitionBytes", task_bytes)
    text = 'a "word",\r\n' * 300_000
    escaped = text.replace('"', '""')
    (tmp_path / "long.csv").write_bytes(f'h\r\n1,2,"{escaped}"\r\n'.encode())
    assert collect_sorted_rows(CsvFolder(spark, str(tmp_path), FIELDS).read(), "c") == [
        (text,)
    ]


@pytest.mark.parametrize(
    "name",
    [
        "_a.csv",
        ".b",
        "c d+e%20f.csv",
        "g:h[1]*.gz",
        "é😀",
        "base64~aQ==.csv",
        "../j",
        "",
    ],
)
def test_upload_names_round_trip_through_landing_directory(spark, tmp_path, name):
    landing_dir = tmp_path / "in [1] 100%"
    write_uploads(uploads(spark, {name: "h\n1,2,3"}), str(landing_dir))
    assert collect_sorted_rows(
        CsvFolder(spark, str(landing_dir), FIELDS).read(
            create_file_names_df(spark, name)
        ),
        "file_name",
    ) == [(name,)]
    assert [path.parent for path in tmp_path.rglob("*") if path.is_file()] == [
        landing_dir
    ]


def test_externally_written_file_keeps_its_name(spark, tmp_path):
    (tmp_path / "c d+e%20f.txt").write_text("h\n1,2,3")
    assert collect_sorted_rows(
        CsvFolder(spark, str(tmp_path), FIELDS).read(), "file_name"
    ) == [("c d+e%20f.txt",)]


def test_write_uploads_falls_back_when_arrow_cannot_open_filesystem(spark, tmp_path):
    contents = {"plain.csv": "h\r\n1,2,3\r\n", "é" * 80: "h\n4,5,6"}
    with mock.patch(
        "casemart.sources.uploads.FileSystem", **{"from_uri.side_effect": OSError}
    ):
        write_uploads(uploads(spark, contents), str(tmp_path))
        write_uploads(uploads(spark, {"plain.csv": "h\n7,8,9"}), str(tmp_path))
    records_df = CsvFolder(spark, str(tmp_path), FIELDS).read()
    assert collect_sorted_rows(records_df, "file_name", "c") == [
        ("plain.csv", "3"),
        ("é" * 80, "6"),
    ]


@pytest.mark.parametrize("task_bytes", ["128MB", "4"])
def test_opens_only_requested_files(spark, tmp_path, configure, task_bytes):
    configure("spark.sql.files.maxPartitionBytes", task_bytes)
    for name in ("a.csv", "b.csv", "unreadable.csv.gz"):
        (tmp_path / name).write_text("h\n1,2,3")
    folder = CsvFolder(spark, str(tmp_path), FIELDS)
    assert folder.read(create_file_names_df(spark, "a.csv")).count() == 1
    assert folder.read(create_file_names_df(spark, "a.csv", "b.csv")).count() == 2
    (tmp_path / "late.csv").write_text("h\n1,2,3")
    assert folder.read(create_file_names_df(spark, "a.csv", "b.csv")).count() == 2
