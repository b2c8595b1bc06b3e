"""Tables on plain Parquet with atomic overwrites and appends.

Every write goes to a new numbered folder and is committed only once Spark creates its ``_SUCCESS`` marker::

    fact/000001-replace-0/     overwrites the table with part 0
    fact/000002-put-1/         part 1; the write failed, so it is ignored
    fact/000003-put-1/         part 1
    fact/000004-put-2/         part 2
    fact/000005-put-1-to-2/    parts 1 and 2, compacted

As a result, readers never see a partial write, a job can read a table while overwriting it, and retries cannot
duplicate rows. Nothing is ever deleted; :meth:`Table.unused_folders` lists what a retention job may remove. A table
supports only one writer at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from functools import cached_property
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import IntegerType, StructType

from casemart.runtime import create_local_df
from casemart.sources.folders import Folder, literal_path

# Streams compact their small parts once this many have accumulated.
PARTS_PER_PACK = 32

# Parquet skips whole pages, so small pages let a lookup in a sorted file read few unrelated rows.
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1000"}

_FOLDER_NAME_PATTERN = re.compile(r"(\d+)-(replace|put)-(\d+)(?:-to-(\d+))?")


class Write(NamedTuple):
    """A numbered write folder containing parts ``first`` through ``last``."""

    number: int
    replaces: bool
    first: int
    last: int
    path: str


class Table:
    """A table with a declared schema, made of parts numbered from 0: one per load or streaming micro-batch.

    If ``part_column`` is given, every row stores its part number in that column. Each file is sorted by the
    ``sort_by`` columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        part_column: str | None = None,
        sort_by: Sequence[str] = (),
        write_options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.path = path
        self.part_column = part_column
        self._declared = schema
        self._sort_by = sort_by
        self._write_options = {
            **(write_options or {}),
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
        }
        self._last_scan: tuple[list[str], DataFrame | None] = [], None

    @cached_property
    def schema(self) -> StructType:
        declared_schema = (
            StructType.fromDDL(self._declared)
            if isinstance(self._declared, str)
            else self._declared
        )
        nullable_schema = declared_schema.toNullable()
        return (
            nullable_schema.add(self.part_column, IntegerType())
            if self.part_column
            else nullable_schema
        )

    def parts(self) -> list[int]:
        """Return the committed part numbers in ascending order."""
        return sorted(self._live())

    def reaches(self, part: int) -> bool:
        """Return whether ``part`` or a later one is committed. Jobs that write parts in order skip such a part."""
        return any(committed_part >= part for committed_part in self._live())

    def read(self, through: int | None = None) -> DataFrame:
        """Read a snapshot of the table, optionally only parts up to ``through``. Later writes do not affect it."""
        return (
            self._scan(self._live().values())
            if through is None
            else self._read_between(0, through)
        )

    def read_part(self, part: int) -> DataFrame:
        """Read one part, returning an empty DataFrame if it does not exist."""
        return self._read_between(part, part)

    def read_before(self, part: int) -> DataFrame:
        """Read the snapshot from before ``part`` and later parts were written, even if they overwrote the table."""
        writes = self._writes("*/_SUCCESS")
        while writes and writes[-1].last >= part:
            writes.pop()
        return self._scan(_replay_writes(writes).values())

    def put(self, df: DataFrame, part: int, replace: bool = False) -> None:
        """Write ``df`` as ``part``, overwriting that part. With ``replace``, overwrite the whole table.

        Columns are selected by name and cast to the declared types; a missing column raises an error.
        """
        if part < 0:
            raise ValueError(f"Parts are numbered from 0, not {part}.")
        compacted_writes = (
            []
            if replace
            else [write for write in self._live().values() if write.first < write.last]
        )
        if any(write.first <= part <= write.last for write in compacted_writes):
            raise ValueError(
                f"Part {part} of {self.path} is packed with others and cannot be rewritten alone."
            )
        columns = [
            f"CAST({int(part) if field.name == self.part_column else f'`{field.name}`'}"
            f" AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in self.schema
        ]
        self._write(
            df.selectExpr(*columns), f"{'replace' if replace else 'put'}-{part}"
        )

    def replace(self, df: DataFrame, part: int = 0) -> None:
        """Create or overwrite the table with ``df``."""
        self.put(df, part, replace=True)

    def clear(self, part: int) -> None:
        """Remove all rows from a committed ``part``, even if it has been compacted with others."""
        if not self.read_part(part).isEmpty():
            write = self._live()[part]
            remaining_df = self._scan([write]).filter(
                f"`{self.part_column}` <> {int(part)}"
            )
            self._write(remaining_df, f"put-{write.first}-to-{write.last}")

    def versions(self) -> dict[int, str]:
        """Return a version string for each part, which changes whenever its rows may have changed."""
        return {part: str(write.number) for part, write in self._live().items()}

    def pack(self) -> None:
        """Compact the parts added since the first part or last compaction into well-sized files, if there are enough.

        Does nothing for a table without a ``part_column``, whose parts could not be distinguished afterwards.
        """
        appended = [write for _, write in sorted(self._live().items())][1:]
        uncompacted = list(
            takewhile(lambda write: write.first == write.last, reversed(appended))
        )
        if self.part_column and len(uncompacted) >= PARTS_PER_PACK:
            self._write(
                self._scan(uncompacted).hint("rebalance"),
                f"put-{uncompacted[-1].first}-to-{uncompacted[0].last}",
            )

    def unused_folders(self) -> list[str]:
        """List the folders of superseded and failed writes, excluding writes that may still be running."""
        live_writes = set(self._live().values())
        latest_number = max((write.number for write in live_writes), default=0)
        return [
            write.path
            for write in self._writes("*")
            if write.number < latest_number and write not in live_writes
        ]

    @cached_property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.path)

    def _live(self) -> dict[int, Write]:
        return _replay_writes(self._writes("*/_SUCCESS"))

    def _writes(self, pattern: str) -> list[Write]:
        matches = (
            _FOLDER_NAME_PATTERN.fullmatch(path.split("/")[0])
            for path in self._folder.find(pattern)
        )
        return sorted(
            Write(
                int(m[1]),
                m[2] == "replace",
                int(m[3]),
                int(m[4] or m[3]),
                f"{self._folder.path}/{m[0]}",
            )
            for m in matches
            if m
        )

    def _write(self, df: DataFrame, label: str) -> None:
        next_number = 1 + max((write.number for write in self._writes("*")), default=0)
        self._writer(df).options(**self._write_options).parquet(
            f"{self._folder.path}/{next_number:06d}-{label}"
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return (df.sortWithinPartitions(*self._sort_by) if self._sort_by else df).write

    def _read_between(self, first: int, last: int) -> DataFrame:
        writes = [
            write
            for write in self._live().values()
            if write.first <= last and write.last >= first
        ]
        if all(first <= write.first and write.last <= last for write in writes):
            return self._scan(writes)
        return self._scan(writes).filter(
            f"`{self.part_column}` BETWEEN {first} AND {last}"
        )

    def _scan(self, writes: Iterable[Write]) -> DataFrame:
        return self._read_folders(sorted({write.path for write in writes}))

    def _read_folders(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_local_df(self.spark, [], self.schema)
        # Committed folders are immutable, so reuse the previous file listing for the same paths.
        cached_paths, df = self._last_scan
        if paths != cached_paths:
            df = self.spark.read.schema(self.schema).parquet(*map(literal_path, paths))
            self._last_scan = paths, df
        return df


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Create or overwrite the table at ``path`` with ``df``, and return its new contents."""
    table = Table(df.sparkSession, path, df.schema)
    table.replace(df)
    return table.read()


def _replay_writes(writes: list[Write]) -> dict[int, Write]:
    """Replay ``writes`` in order and map each live part to the write that contains it."""
    write_by_part: dict[int, Write] = {}
    for write in writes:
        if write.replaces:
            write_by_part.clear()
        write_by_part.update(dict.fromkeys(range(write.first, write.last + 1), write))
    return write_by_part
