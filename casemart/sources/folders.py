"""Folder utilities built on the session's Hadoop file systems, supporting any path that Spark can read."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


class Folder:
    """A folder that may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_class(path)
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._files.makeQualified(hadoop_path).toString()

    def find(self, pattern: str) -> list[str]:
        """Return the paths matching a glob ``pattern``. The pattern and results are relative to this folder."""
        depth = pattern.count("/") + 1
        statuses = (
            self._files.globStatus(
                self._path_class(f"{literal_path(self.path)}/{pattern}")
            )
            or []
        )
        return [
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        ]

    def mark(self, name: str) -> None:
        """Create a new empty marker file and any missing parent folders."""
        self._files.create(self._path_class(f"{self.path}/{name}"), False).close()

    def rename(self, source: str, target: str) -> None:
        """Rename a file or folder within this folder, creating any missing parents of ``target``."""
        self._files.mkdirs(self._path_class(f"{self.path}/{target}").getParent())
        if not self._files.rename(
            *(self._path_class(f"{self.path}/{name}") for name in (source, target))
        ):
            raise OSError(f"Could not rename {source} to {target} in {self.path}.")


def file_stream(
    spark: SparkSession, max_batch_bytes: int | None = None
) -> DataStreamReader:
    """Return a file stream reader that processes a backlog in micro-batches of about ``max_batch_bytes``.

    By default Spark silently skips files over a week older than the newest one, which can affect moved or copied
    files. This reader accepts files of any age.

    Spark also launches one listing task per file in a batch. Unless the session already limits listing parallelism,
    this sets the limit to two tasks per core.
    """
    if spark.conf.get(_LISTING_PARALLELISM_KEY, None) is None:
        spark.conf.set(
            _LISTING_PARALLELISM_KEY, 2 * spark.sparkContext.defaultParallelism
        )
    reader = spark.readStream.option("maxFileAge", "365000d")
    return (
        reader.option("maxBytesPerTrigger", max_batch_bytes)
        if max_batch_bytes
        else reader
    )


def literal_path(path: str) -> str:
    """Escape glob metacharacters in ``path`` so that Spark's readers treat it literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
