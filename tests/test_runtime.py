import threading
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from casemart.runtime import (
    checkpoint,
    collect_at_most,
    materialize,
    run_pipelined,
    run_concurrently,
    scratch_path,
    scratch_scope,
    shared_folder,
    repartition_if_small,
)


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark, tmp_path):
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": f"{tmp_path}/"}, sparkContext=spark.sparkContext
    )
    first_path = scratch_path(session, "x")
    second_path = scratch_path(session, "x")
    assert first_path != second_path and first_path.startswith(
        f"{tmp_path}/casemart/x-"
    )


@pytest.mark.parametrize("master", ["yarn", "k8s://cluster", "local-cluster[2,1,1024]"])
def test_shared_folder_raises_on_cluster_without_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    def exists(df) -> bool:
        return Path(urlparse(df.inputFiles()[0]).path).exists()

    unscoped_df = materialize(spark.range(1))
    with pytest.raises(KeyError), scratch_scope(spark):
        outer_dfs = run_concurrently(
            spark,
            lambda: materialize(spark.range(1)),
            lambda: checkpoint(spark.range(1)),
        )
        with scratch_scope(spark):
            inner_df = materialize(spark.range(1))
        assert all(map(exists, outer_dfs)) and not exists(inner_df)
        raise KeyError
    assert (
        exists(unscoped_df)
        and exists(materialize(spark.range(1)))
        and not any(map(exists, outer_dfs))
    )


def test_collect_at_most_returns_none_only_above_limit(spark):
    assert len(collect_at_most(spark.range(3), 3)) == 3
    assert collect_at_most(spark.range(4), 3) is None


def test_only_small_inputs_are_repartitioned(spark):
    small_df = spark.range(0, 10, 1, 1)
    large_df = spark.range(10**12)
    assert (
        repartition_if_small(small_df).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )
    assert repartition_if_small(large_df) is large_df


def test_actions_run_concurrently_and_inherit_job_group(spark):
    barrier = threading.Barrier(2, timeout=30)

    def get_job_group() -> str:
        barrier.wait()
        return spark.sparkContext.getLocalProperty("spark.jobGroup.id")

    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        assert run_concurrently(spark, get_job_group, get_job_group) == [
            "nightly",
            "nightly",
        ]
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_run_pipelined_stops_at_first_failed_item(spark):
    processed, reported = [], []

    def process(item: int) -> None:
        if item == 2:
            raise KeyError(item)
        processed.append(item)

    with pytest.raises(KeyError):
        run_pipelined(spark, range(5), process, reported.append)
    assert processed == reported == [0, 1]
