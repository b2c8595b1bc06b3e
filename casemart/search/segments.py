"""Base class for stored indexes, which are rebuilt atomically and grow by appending segments."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from casemart.runtime import scratch_scope
from casemart.sources.builds import BuildVersions
from casemart.sources.tables import Table

# The review columns that searches may filter on. Filters compare against the raw values.
FILTER_ATTRIBUTES = ("diagnosis_category", "report_year")


class SegmentedIndex(ABC):
    """An index of one text column or of its vectors, with raw text ``attributes`` to filter on.

    Each row is a separate document, identified by its ``row_id`` within its segment. A rebuild writes all tables to
    a new folder, so the old index keeps serving searches until the new one is complete.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        text: str = "findings",
        attributes: Sequence[str] = FILTER_ATTRIBUTES,
    ):
        self.spark = spark
        self.text = text
        self.attributes = tuple(attributes)
        self._builds = BuildVersions(spark, path)

    def segments(self) -> list[int]:
        """Return the searchable segments: those present in every table."""
        return self._segments_in(self._builds.current())

    def build(self, df: DataFrame, segment: int = 0) -> None:
        """Create or replace the index."""
        with self._builds.replacing() as folder, scratch_scope(self.spark):
            self._store(folder, df, segment)

    def add(self, df: DataFrame, segment: int) -> None:
        """Append a segment. Segments must be added in ascending order; an existing segment is skipped."""
        folder = self._builds.current()
        if not (existing_segments := self._segments_in(folder)):
            self.build(df, segment)
        elif existing_segments[-1] < segment:
            with scratch_scope(self.spark):
                self._store(folder, df, segment)
            for table in self._tables(folder):
                table.pack()

    def clear(self, segment: int) -> None:
        """Delete the rows of one segment from the index."""
        for table in self._tables(self._builds.current()):
            table.clear(segment)

    def unused_folders(self) -> list[str]:
        """List the folders left by earlier builds and by superseded or failed writes."""
        superseded = [
            folder
            for table in self._tables(self._builds.current())
            for folder in table.unused_folders()
        ]
        return self._builds.unused_folders() + superseded

    def _segments_in(self, folder: str) -> list[int]:
        return sorted(
            set.intersection(*(set(table.parts()) for table in self._tables(folder)))
        )

    @abstractmethod
    def _tables(self, folder: str) -> Sequence[Table]:
        """Return the tables of one build that are partitioned by segment."""

    @abstractmethod
    def _store(self, folder: str, rows: DataFrame, segment: int) -> None:
        """Write ``rows`` to the build's tables as ``segment``."""
