"""Tables maintained by incremental upserts: the current version of every review, and running reports."""

from __future__ import annotations

from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.model import DESCRIPTIVE_FIELDS, Report, string_columns_ddl
from casemart.operators.lookup import lookup_join
from casemart.operators.reports import (
    PARTIAL_AGGREGATE_TYPES,
    aggregate_facts,
    with_measures,
)
from casemart.operators.reviews import eligible_reviews
from casemart.runtime import materialize, scratch_scope
from casemart.sources.keyed_tables import KeyedTable


class CurrentReviews:
    """The latest version of each review. Unlike the insert-only fact table, this table accepts updates."""

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            f"reference_id string, load_no int, row_id bigint, report_year int, {string_columns_ddl(DESCRIPTIVE_FIELDS)},"
            " findings string, first_load_no int, num_versions bigint"
        )
        self.table = KeyedTable(
            spark,
            path,
            schema,
            ["reference_id"],
            {"first_load_no": F.least, "num_versions": add},
        )

    def merge(self, df: DataFrame, load_no: int) -> None:
        """Upsert a load by ``reference_id``, deduplicating it to the full row with the highest ``row_id`` per ID."""
        if self.table.has_merged(load_no):
            return
        versions = eligible_reviews(df)
        # Find the latest versions from the ID columns alone, then join only the few duplicate IDs to the full rows.
        counts = versions.groupBy("reference_id").agg(
            F.max("row_id").alias("winner"), F.count("*").alias("rivals")
        )
        history_columns = {
            "first_load_no": F.lit(load_no),
            "num_versions": F.coalesce("rivals", F.lit(1)),
        }
        with scratch_scope(df.sparkSession):
            with_counts = lookup_join(
                versions,
                materialize(counts.filter("rivals > 1")),
                ["reference_id"],
                "left",
            )
            latest = with_counts.filter("winner IS NULL OR winner = row_id").withColumn(
                "load_no", F.lit(load_no)
            )
            self.table.merge(latest.withColumns(history_columns), load_no)

    def read(self) -> DataFrame:
        """Return one cleaned row per ID, with the load it first appeared in and its version count."""
        return self.table.read()


class RunningReport:
    """A report updated incrementally from each load's new facts, for when a full rebuild is too expensive."""

    def __init__(self, spark: SparkSession, path: str, report: Report):
        self.keys = report.keys
        columns = [
            report.key_schema,
            *(f"{name} {dtype}" for name, dtype in PARTIAL_AGGREGATE_TYPES.items()),
            "last_load_no int",
        ]
        self.table = KeyedTable(
            spark,
            path,
            ", ".join(columns),
            report.keys,
            dict.fromkeys(PARTIAL_AGGREGATE_TYPES, add),
        )

    def merge(self, new_facts: DataFrame, load_no: int) -> None:
        """Aggregate a load's cleaned, scored facts and upsert the affected groups."""
        self.table.merge(
            aggregate_facts(new_facts, self.keys).withColumn(
                "last_load_no", F.lit(load_no)
            ),
            load_no,
        )

    def read(self) -> DataFrame:
        """Return the same report as a full rebuild, plus the last load that updated each group."""
        return with_measures(self.table.read()).select(
            *self.keys, "num_reviews", "avg_sentiment", "last_load_no"
        )
