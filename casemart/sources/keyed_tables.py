"""Merge-on-read upserts on plain Parquet that write only the changed rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.runtime import fits_broadcast, materialize, scratch_scope
from casemart.sources.tables import Table

Combine = Callable[[Column, Column], Column]


class KeyedTable:
    """A table with one current row per non-null ``key``, updated by numbered merges.

    A merge writes its rows as one part, each with the part number of the row it supersedes, and reads filter out the
    superseded rows. Once those are the majority, the table is compacted. This limits read amplification to a factor
    of two and bounds the amortized rewrite cost per merged row.

    ``combine`` maps a column to a function of its stored and new values, such as addition for a running count.
    All other columns take the new value.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        combine: Mapping[str, Combine],
    ):
        self.key = list(key)
        self.combine = combine
        self._versions = Table(spark, path, f"{schema}, supersedes int", "merge_no")

    def has_merged(self, merge_no: int) -> bool:
        """Return whether this merge or a later one has been committed."""
        return self._versions.reaches(merge_no)

    def merge(self, changes_df: DataFrame, merge_no: int) -> None:
        """Upsert ``changes_df``, which has one row per key. Merge numbers must increase; replays are skipped."""
        if self.has_merged(merge_no):
            return
        if not self._versions.parts():
            self._versions.put(
                changes_df.withColumn("supersedes", F.lit(None)), merge_no
            )
            return
        combined_columns = {
            name: F.when(F.isnull("supersedes"), F.col(name)).otherwise(
                combine(F.col(f"_stored_{name}"), F.col(name))
            )
            for name, combine in self.combine.items()
        }
        with scratch_scope(changes_df.sparkSession):
            merged_df = changes_df.join(self._stored_for(changes_df), self.key, "left")
            self._versions.put(merged_df.withColumns(combined_columns), merge_no)
        num_stored, num_superseded = (
            self._versions.read().agg(F.count("*"), F.count("supersedes")).first()
        )
        if 2 * num_superseded > num_stored:
            self.compact()
        else:
            self._versions.pack()

    def read(self) -> DataFrame:
        """Read the current row for each key."""
        versions_df = self._versions.read()
        if len(self._versions.parts()) > 1:
            # Materialize the superseded keys so that Spark knows their size and can avoid shuffling the full rows.
            superseded_df = versions_df.select(
                *self.key, F.col("supersedes").alias("merge_no")
            ).dropna()
            versions_df = versions_df.join(
                materialize(superseded_df), [*self.key, "merge_no"], "left_anti"
            )
        return versions_df.select(*self._versions.schema.names[:-2])

    def compact(self) -> None:
        """Rewrite the current rows as a single part to restore read performance after many merges."""
        if parts := self._versions.parts():
            with scratch_scope(self._versions.spark):
                self._versions.replace(
                    self.read().withColumn("supersedes", F.lit(None)), parts[-1]
                )

    def _stored_for(self, changes_df: DataFrame) -> DataFrame:
        """Return the current part number and values to combine for at least the stored keys in ``changes_df``."""
        versions_df = self._versions.read()
        latest_aggs = [F.max("merge_no").alias("supersedes")]
        latest_aggs += [
            F.max_by(name, "merge_no").alias(f"_stored_{name}") for name in self.combine
        ]
        if fits_broadcast(versions_df.select(*self.key, *self.combine)):
            return versions_df.groupBy(*self.key).agg(*latest_aggs)
        # Materialize the matched keys so that Spark knows their size and can avoid shuffling the changed rows.
        matched_df = versions_df.join(
            changes_df.select(*self.key), self.key, "left_semi"
        )
        return materialize(matched_df.groupBy(*self.key).agg(*latest_aggs))
