"""A two-level index from sorted URL keys to the captures in a web archive.

The first level holds ``key {json}`` lines, sorted by key and compressed in blocks. The second is a sparse directory
with one entry per block, stored as the footer of each index file. A manifest lists the files and their key ranges. A
lookup binary-searches the manifest and directories, then reads only the blocks that may contain the requested keys.
"""

from __future__ import annotations

import json
import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from itertools import batched, groupby
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.llm.archive_files import (
    GzipMemberReader,
    GzipMemberStore,
    GzipMemberWriter,
    map_rows,
)
from casemart.sources.folders import literal_path

# The manifest is broadcast, so the file count is capped. Beyond this limit, the files get larger instead.
MAX_INDEX_FILES = 20_000
_LINES_PER_FILE = 2_000_000

_MANIFEST_SCHEMA = (
    "first string, last string, file string, offset bigint, length bigint"
)
_BLOCK_REQUEST_SCHEMA = (
    "file string, offset bigint, length bigint, low string, high string"
)


class CaptureIndex:
    """A capture index stored under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._manifest_path = f"{path}/manifest"
        self._store = GzipMemberStore(spark, path)

    def write(self, captures: DataFrame, lines_per_block: int) -> None:
        """Index ``captures`` by ``key``, which must be a string without spaces or control characters.

        Rows are range-partitioned by key and content, so a hot key is spread across blocks, files and tasks.
        """
        store = self._store

        def write_file(lines: Iterator[tuple]) -> Iterator[tuple]:
            writer, directory = None, []
            for block in batched(lines, lines_per_block):
                writer = writer or GzipMemberWriter(store)
                text = "".join(f"{key} {entry}\n" for key, entry in block)
                directory.append(
                    [block[0][0], block[-1][0], *writer.append(text.encode())]
                )
            if writer:
                location = writer.append(json.dumps(directory).encode())
                yield directory[0][0], directory[-1][1], writer.publish(
                    ".cdxj.gz"
                ), *location

        num_files = max(
            self._spark.sparkContext.defaultParallelism,
            math.ceil(captures.count() / _LINES_PER_FILE),
        )
        lines = captures.select(
            "key", F.to_json(F.struct(*captures.drop("key").columns)).alias("entry")
        )
        partitioned = lines.repartitionByRange(
            min(num_files, MAX_INDEX_FILES), "key", "entry"
        )
        map_rows(
            partitioned.sortWithinPartitions("key", "entry"),
            write_file,
            _MANIFEST_SCHEMA,
        ).write.parquet(self._manifest_path)

    def blocks(self, key_ranges: DataFrame) -> DataFrame:
        """Return one row for each key range (``low`` to ``high``) and index block that it overlaps."""
        store = self._store
        manifest_df = self._spark.read.schema(_MANIFEST_SCHEMA).parquet(
            literal_path(self._manifest_path)
        )
        manifest = self._spark.sparkContext.broadcast(
            sorted(map(tuple, manifest_df.collect()))
        )

        def search_directories(requested_ranges: Iterator[tuple]) -> Iterator[tuple]:
            reader, current_file, directory = GzipMemberReader(store), None, []
            for low, high in requested_ranges:
                for _, _, file, offset, length in _find_overlapping_entries(
                    manifest.value, low, high
                ):
                    if file != current_file:
                        current_file, directory = file, json.loads(
                            reader.read(file, offset, length)
                        )
                    yield from (
                        (file, *location, low, high)
                        for _, _, *location in _find_overlapping_entries(
                            directory, low, high
                        )
                    )

        sorted_ranges = key_ranges.select("low", "high").distinct().orderBy("low")
        return map_rows(sorted_ranges, search_directories, _BLOCK_REQUEST_SCHEMA)

    def find(self, key_ranges: DataFrame, schema: str) -> DataFrame:
        """Return ``key`` and the ``schema`` columns of the captures in each range, ``low`` to ``high`` inclusive."""
        store = self._store

        def search_blocks(requests: Iterator[tuple]) -> Iterator[tuple]:
            reader = GzipMemberReader(store)
            for location, block_requests in groupby(requests, itemgetter(0, 1, 2)):
                lines = [
                    line.split(" ", 1)
                    for line in reader.read(*location).decode().split("\n")[:-1]
                ]
                keys = [key for key, _ in lines]
                for *_, low, high in block_requests:
                    yield from lines[bisect_left(keys, low) : bisect_right(keys, high)]

        requests = (
            self.blocks(key_ranges)
            .hint("rebalance", "file", "offset")
            .sortWithinPartitions("file", "offset")
        )
        lines = map_rows(requests, search_blocks, "key string, entry string")
        return lines.select("key", F.from_json("entry", schema).alias("entry")).select(
            "key", "entry.*"
        )


def _find_overlapping_entries(
    entries: Sequence[Sequence], low: str, high: str
) -> Sequence[Sequence]:
    """Binary-search sorted ``(first_key, last_key, ...)`` entries for those that overlap ``[low, high]``."""
    return entries[
        bisect_left(entries, low, key=itemgetter(1)) : bisect_right(
            entries, high, key=itemgetter(0)
        )
    ]
