"""Atomic replacement of a set of tables, such as those of an index."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import SparkSession

from casemart.sources.folders import Folder

_FINISHED = "_FINISHED"


class BuildVersions:
    """Versioned build folders under ``path``. The latest finished build is the current one."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path

    def current(self) -> str:
        """Return the current build's folder, or a nonexistent path if no build has finished yet."""
        return self._path_of(self._newest(f"/{_FINISHED}"))

    @contextmanager
    def replacing(self) -> Iterator[str]:
        """Yield a new build folder, which becomes current only if the ``with`` block exits without an error."""
        version = self._newest() + 1
        yield self._path_of(version)
        self._folder.mark(f"build-{version:06d}/{_FINISHED}")

    def unused_folders(self) -> list[str]:
        """List the folders of builds older than the current one."""
        current_version = self._newest(f"/{_FINISHED}")
        return [
            self._path_of(version)
            for version in sorted(self._numbers())
            if version < current_version
        ]

    @cached_property
    def _folder(self) -> Folder:
        return Folder(self._spark, self._path)

    def _numbers(self, glob_suffix: str = "") -> list[int]:
        return [
            int(path.split("/")[0].removeprefix("build-"))
            for path in self._folder.find(f"build-*{glob_suffix}")
        ]

    def _newest(self, glob_suffix: str = "") -> int:
        return max(self._numbers(glob_suffix), default=0)

    def _path_of(self, version: int) -> str:
        return f"{self._folder.path}/build-{version:06d}"
