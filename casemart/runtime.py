"""Helpers for running jobs safely on a cluster: shared scratch space, size checks and concurrent actions."""

from __future__ import annotations

import logging
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from functools import reduce
from itertools import product
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

log = logging.getLogger("casemart")

# Thread-local Spark property holding the innermost scratch scope's directory. Concurrent actions inherit it.
_SCRATCH_SCOPE_KEY = "casemart.scratchScope"


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not re.fullmatch(r"local(\[.*])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="casemart-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/casemart/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Store a job's intermediate results in a new directory that is deleted on exit.

    Intended for jobs that end by writing their tables: DataFrames created in the scope must not be used after it.
    """
    sc = spark.sparkContext
    scope_dir = scratch_path(spark, "scope")
    outer_scope_dir = sc.getLocalProperty(_SCRATCH_SCOPE_KEY)
    sc.setLocalProperty(_SCRATCH_SCOPE_KEY, scope_dir)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCRATCH_SCOPE_KEY, outer_scope_dir)
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(scope_dir)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    if rows.sparkSession.sparkContext.getLocalProperty(_SCRATCH_SCOPE_KEY):
        return materialize(rows)
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Like :func:`checkpoint`, but write Parquet so downstream steps get column pruning and accurate size estimates."""
    spark = rows.sparkSession
    scope_dir = spark.sparkContext.getLocalProperty(_SCRATCH_SCOPE_KEY)
    path = (
        f"{scope_dir}/step-{uuid.uuid4().hex}"
        if scope_dir
        else scratch_path(spark, "step")
    )
    # With dictionary encoding, a million copies of a long string would look small enough to broadcast.
    rows.write.option("parquet.enable.dictionary", "false").parquet(
        path, compression="snappy"
    )
    return spark.read.schema(rows.schema).parquet(path)


def get_conf_bytes(spark: SparkSession, key: str) -> int:
    """Parse a session size setting such as ``10MB`` into bytes."""
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", spark.conf.get(key).strip().lower()
    ).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether ``rows`` are within the session's ``spark.sql.autoBroadcastJoinThreshold``.

    Their size is the optimizer's: that of the files for stored data, and a generous guess after a join.
    """
    size_bytes = _estimate_plan_bytes(rows._jdf.queryExecution().optimizedPlan())
    return size_bytes <= get_conf_bytes(
        rows.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    )


def repartition_if_small(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input to one partition per core before expensive per-row work.

    An input whose scan already has a split for every core is not shuffled.
    """
    spark = rows.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    source_plan = rows._jdf.queryExecution().analyzed().collectLeaves().head()
    if _estimate_plan_bytes(source_plan) >= num_cores * get_conf_bytes(
        spark, "spark.sql.files.openCostInBytes"
    ):
        return rows
    return rows.repartition(num_cores, *keys)


def collect_at_most(rows: DataFrame, max_rows: int) -> list[Row] | None:
    """Collect ``rows``, or return None if there are more than ``max_rows`` so the caller can fall back."""
    head = rows.limit(max_rows + 1).collect()
    return head if len(head) <= max_rows else None


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from Python tuples, using Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    df = spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
    return df if records else df.limit(0)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently so small ones can use the cores a large one leaves idle.

    Results are returned in input order. An exception is raised only after all actions have finished.
    """
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def run_pipelined(
    spark: SparkSession, items: Sequence, *stages: Callable[[Any], None]
) -> None:
    """Pass ``items`` in order through all ``stages``, running the stages concurrently on different items.

    On failure, neither the failed item nor any later item proceeds past that stage, and the exception is re-raised.
    """

    def run_stage(
        stage: Callable[[Any], None], item: Any, dependencies: list[Future]
    ) -> None:
        for dependency in dependencies:
            dependency.result()
        stage(item)

    futures: dict[tuple[int, int], Future] = {}
    with ExitStack() as stack:
        pools = [stack.enter_context(ThreadPoolExecutor(1)) for _ in stages]
        for (i, item), (s, stage) in product(enumerate(items), enumerate(stages)):
            upstream = [
                futures[key] for key in ((i - 1, s), (i, s - 1)) if key in futures
            ]
            futures[i, s] = pools[s].submit(
                inheritable_thread_target(spark)(run_stage), stage, item, upstream
            )
    for future in futures.values():
        future.result()


def show(title: str, rows: DataFrame, limit: int = 10) -> list[Row]:
    """Log a preview of up to ``limit`` arbitrary rows and return them."""
    head = rows.limit(limit).collect()
    lines = [
        " | ".join(f"{value!s:.40}".replace("\n", " ") for value in row)
        for row in [rows.columns, *head]
    ]
    log.info("%s\n  %s", title, "\n  ".join(lines))
    return head


def _estimate_plan_bytes(plan: Any) -> int:
    return int(str(plan.stats().sizeInBytes()))
