"""Review tables in which some rows may still be pending enrichment."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.runtime import union_all
from casemart.sources.tables import Table, Write

_PENDING = "pending"

# These tables are mostly text, which takes twice the space with Spark's default codec.
_WRITE_OPTIONS = {"compression": "zstd"}


def is_pending() -> Column:
    """Return whether a row is pending enrichment. Rows with neither findings nor a summary cannot get a sentiment."""
    return F.isnull("sentiment") & (F.isnotnull("findings") | F.isnotnull("summary"))


class EnrichedTable(Table):
    """A table with one part per load, whose pending rows can be replaced without rewriting the others.

    A retry writes a new copy of a load's pending rows to a hidden subfolder of that load, and readers skip pending
    rows in all but the latest folder. This needs no join, only a filter on a stored flag that Parquet can push down.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        super().__init__(
            spark,
            path,
            f"{schema}, {_PENDING} boolean",
            "load_no",
            write_options=_WRITE_OPTIONS,
        )

    def read(self, through: int | None = None) -> DataFrame:
        return super().read(through).drop(_PENDING)

    def read_part(self, part: int) -> DataFrame:
        return super().read_part(part).drop(_PENDING)

    def read_pending(self) -> DataFrame:
        """Read the rows pending enrichment across all loads."""
        latest_folders = [
            folders[-1] for folders in self._with_retries(self._live().values())
        ]
        return self._read_folders(latest_folders).filter(_PENDING).drop(_PENDING)

    def read_retried(self) -> DataFrame:
        """Read the rows that were enriched by a retry."""
        retry_folders = [
            folder
            for folders in self._with_retries(self._live().values())
            for folder in folders[1:]
        ]
        return self._read_folders(retry_folders).filter(~F.col(_PENDING)).drop(_PENDING)

    def put(self, df: DataFrame, part: int, replace: bool = False) -> None:
        super().put(df.withColumn(_PENDING, is_pending()), part, replace)

    def replace_pending(self, retried_df: DataFrame) -> list[int]:
        """Write ``retried_df``, the rows from :meth:`read_pending` with any new results, and return the updated loads.

        Nothing is written for a load whose rows are all still pending.
        """
        updated_loads = sorted(
            n
            for (n,) in retried_df.filter(~is_pending())
            .select("load_no")
            .distinct()
            .collect()
        )
        for load_no in updated_loads:
            name = self._live()[load_no].path.rpartition("/")[2]
            folder = f"{self._folder.path}/{name}/_retries/{len(self._folder.find(f'{name}/_retries/*')):06d}"
            load_df = (
                retried_df.filter(F.col("load_no") == load_no)
                .withColumn(_PENDING, is_pending())
                .to(self.schema)
            )
            load_df.write.options(**self._write_options).parquet(folder)
        return updated_loads

    def versions(self) -> dict[int, str]:
        writes = sorted(set(self._live().values()))
        return {
            write.first: f"{write.number}-{len(paths)}"
            for write, paths in zip(writes, self._with_retries(writes))
        }

    def _scan(self, writes: Iterable[Write]) -> DataFrame:
        folders_by_load = self._with_retries(writes)
        dfs = [self._read_folders([folders[-1] for folders in folders_by_load])]
        if older_folders := [
            folder for folders in folders_by_load for folder in folders[:-1]
        ]:
            dfs.append(self._read_folders(older_folders).filter(~F.col(_PENDING)))
        return union_all(reversed(dfs))

    def _with_retries(self, writes: Iterable[Write]) -> list[list[str]]:
        """Return each write's folder followed by its completed retry folders, in write order."""
        retry_folders = defaultdict(list)
        for marker in sorted(self._folder.find("*/_retries/*/_SUCCESS")):
            folder = f"{self._folder.path}/{marker.removesuffix('/_SUCCESS')}"
            retry_folders[folder.rpartition("/_retries/")[0]].append(folder)
        return [
            [write.path, *retry_folders[write.path]] for write in sorted(set(writes))
        ]
