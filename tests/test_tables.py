from operator import add
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from casemart.runtime import create_local_df, shared_folder
from casemart.sources import tables
from casemart.sources.keyed_tables import KeyedTable
from casemart.sources.tables import Table, replace_table
from tests.support import collect_sorted_rows


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "a [table]"), "id int", "load_no")


def test_unwritten_table_is_empty_with_declared_schema(table):
    assert table.parts() == [] and not table.reaches(0)
    assert (
        table.read().dtypes == [("id", "int"), ("load_no", "int")]
        and table.read().isEmpty()
    )


def test_put_appends_new_partitions_and_overwrites_existing_ones(spark, table):
    table.put(spark.range(1), 0)
    table.put(spark.range(9), 3)
    table.put(spark.range(5, 7), 3)
    assert collect_sorted_rows(table.read()) == [(0, 0), (5, 3), (6, 3)]
    assert collect_sorted_rows(table.read(through=2)) == [(0, 0)]
    assert table.read_part(3).count() == 2 and table.read_part(1).isEmpty()


def test_self_referencing_replace_preserves_reader_snapshot(spark, table):
    table.put(spark.range(1), 0)
    table.put(spark.range(1, 2), 1)
    snapshot_df = table.read()
    table.replace(snapshot_df.select((F.col("id") + 10).alias("id")))
    assert collect_sorted_rows(table.read()) == [(10, 0), (11, 0)]
    assert collect_sorted_rows(snapshot_df) == [(0, 0), (1, 1)]


def test_failed_write_is_not_visible_and_no_files_are_deleted(spark, table):
    table.put(spark.range(1), 0)
    with pytest.raises(Exception, match="broken on purpose"):
        table.replace(
            spark.range(8).select(
                F.when(F.col("id") == 7, F.raise_error("broken on purpose")).alias("id")
            )
        )
    assert (
        collect_sorted_rows(table.read()) == [(0, 0)] and table.unused_folders() == []
    )

    table.replace(spark.range(2, 3))
    unused_folders = [Path(urlparse(folder).path) for folder in table.unused_folders()]
    assert [folder.name for folder in unused_folders] == [
        "000001-put-0",
        "000002-replace-0",
    ]
    assert all(folder.exists() for folder in unused_folders)


def test_compaction_preserves_partitions_and_reduces_file_count(
    spark, table, monkeypatch
):
    monkeypatch.setattr(tables, "PARTS_PER_PACK", 3)
    for partition in range(5):
        table.put(spark.range(partition, partition + 1, numPartitions=1), partition)
        table.pack()
    assert table.parts() == [0, 1, 2, 3, 4] and len(table.read().inputFiles()) == 3
    assert collect_sorted_rows(table.read_part(2)) == [(2, 2)] and collect_sorted_rows(
        table.read(through=1)
    ) == [(0, 0), (1, 1)]
    assert len(table.unused_folders()) == 3
    with pytest.raises(ValueError, match="packed"):
        table.put(spark.range(1), 2)

    for partition in (2, 4):
        table.clear(partition)
    assert table.parts() == [0, 1, 2, 3, 4] and collect_sorted_rows(
        table.read(), "id"
    ) == [(0,), (1,), (3,)]


def test_put_requires_declared_columns(spark, table):
    with pytest.raises(AnalysisException):
        table.put(spark.range(1).toDF("other"), 0)


def test_replace_table_uses_query_schema(spark, tmp_path):
    replace_table(spark.range(3), str(tmp_path))
    assert collect_sorted_rows(
        replace_table(spark.range(1).selectExpr("array(id) AS `a b`"), str(tmp_path))
    ) == [([0],)]


@pytest.mark.parametrize("broadcast_bytes", ["10MB", "-1"])
def test_merge_upserts_idempotently_before_and_after_compaction(
    spark, tmp_path, configure, broadcast_bytes
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    schema = "key string, note string, total bigint"
    keyed_table = KeyedTable(spark, str(tmp_path), schema, ["key"], {"total": add})
    batches = [
        [("a", "first", 1), ("b", "only", 2)],
        [("a", None, 10), ("c", "new", 3)],
        [("a", "last", 100)],
    ]
    for merge_no in (0, 1, 1, 2, 0):
        keyed_table.merge(create_local_df(spark, batches[merge_no], schema), merge_no)
    assert collect_sorted_rows(keyed_table.read()) == [
        ("a", "last", 111),
        ("b", "only", 2),
        ("c", "new", 3),
    ]

    keyed_table.compact()
    for merge_no in (2, 3):
        keyed_table.merge(create_local_df(spark, batches[1], schema), merge_no)
    assert collect_sorted_rows(keyed_table.read()) == [
        ("a", None, 121),
        ("b", "only", 2),
        ("c", "new", 6),
    ]


def test_small_merges_keep_partition_count_bounded_and_leave_no_temp_files(
    spark, tmp_path
):
    scratch_dir = Path(urlparse(shared_folder(spark)).path)
    files_before = set(scratch_dir.rglob("part-*"))
    keyed_table = KeyedTable(
        spark, str(tmp_path), "id bigint, total bigint", ["id"], {"total": add}
    )
    for merge_no in range(100):
        keyed_table.merge(
            spark.range(3, numPartitions=1).withColumn("total", F.lit(1)), merge_no
        )
        assert len(Table(spark, str(tmp_path), "id bigint").parts()) <= 2
    assert set(scratch_dir.rglob("part-*")) <= files_before
    assert collect_sorted_rows(keyed_table.read(), "total") == [(100,)] * 3
