"""Running counts over a stream of reviews. No watermark is set, so late rows are never dropped."""

from __future__ import annotations

from operator import add

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from casemart.functions.cleaning import parse_year
from casemart.model import YEAR_DETERMINATION, Report
from casemart.operators.lookup import filter_by_keys
from casemart.operators.reviews import eligible_reviews
from casemart.runtime import scratch_scope
from casemart.sources.keyed_tables import KeyedTable
from casemart.sources.tables import SMALL_PAGE_OPTIONS, Table
from casemart.streaming.triggers import DEFAULT_FRESHNESS, start

# A batch with more ids than this scans the ledger instead of using point lookups.
MAX_LISTED_IDS = 5_000


class LiveOutcomeCounts:
    """Running review counts that, like the fact table, use only each id's lowest load, regardless of arrival order.

    A ledger records the number of rows counted per id, load and group. When a lower load arrives for a known id, the
    batch adds its counts and retracts the earlier entries with negative ones. The report is then updated incrementally
    from the batch's entries. Rows are pre-aggregated before the shuffle, so a hot id produces only a few entries.

    Ledger files are sorted by id, so a typical batch reads only the Parquet pages containing its ids.
    """

    def __init__(
        self, spark: SparkSession, path: str, report: Report = YEAR_DETERMINATION
    ):
        self.keys = list(report.keys)
        self._checkpoint = f"{path}/checkpoint"
        counts_schema = f"{report.key_schema}, num_reviews bigint"
        ledger_schema = f"reference_id string, load_no int, {counts_schema}"
        self._ledger = Table(
            spark,
            f"{path}/ledger",
            ledger_schema,
            "step",
            ["reference_id"],
            SMALL_PAGE_OPTIONS,
        )
        self._report = KeyedTable(
            spark, f"{path}/report", counts_schema, self.keys, {"num_reviews": add}
        )

    def seed(self, reviews_df: DataFrame) -> None:
        """Initialize the counts from existing reviews. Call once, before the stream first starts."""
        self._apply(reviews_df, 0)

    def start(
        self, reviews_df: DataFrame, freshness: str | None = DEFAULT_FRESHNESS
    ) -> StreamingQuery:
        """Start counting a stream of raw reviews that includes ``load_no``."""
        projected_df = reviews_df.select(
            *dict.fromkeys(["reference_id", "report_year", "load_no", *self.keys])
        )
        writer = projected_df.writeStream.foreachBatch(
            lambda df, batch_id: self._apply(df, batch_id + 1)
        )
        return start(writer, self._checkpoint, freshness)

    def read(self) -> DataFrame:
        """Read the report's keys and ``num_reviews`` as of the last committed batch."""
        return self._report.read().filter("num_reviews > 0")

    def _apply(self, reviews_df: DataFrame, step: int) -> None:
        if not self._ledger.reaches(step):
            with scratch_scope(reviews_df.sparkSession):
                self._ledger.put(self.entries_for(reviews_df), step)
        changes_df = (
            self._ledger.read_part(step)
            .groupBy(*self.keys)
            .agg(F.sum("num_reviews").alias("num_reviews"))
        )
        self._report.merge(changes_df, step)
        self._ledger.pack()

    def entries_for(self, df: DataFrame) -> DataFrame:
        """Return the ledger entries that a batch of reviews would add."""
        keys = ["reference_id", "load_no", *self.keys]
        counts_df = (
            eligible_reviews(df)
            .groupBy(*keys)
            .agg(F.count("*").alias("arrived"), F.lit(0).alias("counted"))
        )
        if self._ledger.parts():
            existing_df = filter_by_keys(
                self._ledger.read(), counts_df, "reference_id", MAX_LISTED_IDS
            )
            counts_df = counts_df.unionByName(
                existing_df.groupBy(*keys).agg(
                    F.lit(0).alias("arrived"), F.sum("num_reviews").alias("counted")
                )
            )
        is_lowest_load = F.col("load_no") == F.min("load_no").over(
            Window.partitionBy("reference_id")
        )
        count_delta = F.when(is_lowest_load, F.col("arrived")).otherwise(
            -F.col("counted")
        )
        return counts_df.withColumn("num_reviews", count_delta).filter(
            "num_reviews <> 0"
        )


class ArrivalMonitor:
    """Row counts and data quality metrics per load and UTC hour of ``landed_at``.

    The streaming state is one small row per load and hour. Each batch writes only the hours that it changed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._checkpoint = f"{path}/checkpoint"
        schema = (
            "load_no int, hour_start timestamp,"
            " num_rows bigint, null_ids bigint, unusable_years bigint, null_findings bigint"
        )
        self._counts = KeyedTable(
            spark, f"{path}/counts", schema, ["load_no", "hour_start"], {}
        )

    def start(
        self, reviews_df: DataFrame, freshness: str | None = DEFAULT_FRESHNESS
    ) -> StreamingQuery:
        """Start monitoring a stream of raw reviews that includes ``load_no`` and ``landed_at``."""
        counts_df = reviews_df.groupBy(
            "load_no", F.window("landed_at", "1 hour")["start"].alias("hour_start")
        ).agg(
            F.count("*").alias("num_rows"),
            F.count_if(F.isnull("reference_id")).alias("null_ids"),
            F.count_if(F.isnull(parse_year("report_year"))).alias("unusable_years"),
            F.count_if(F.isnull("findings")).alias("null_findings"),
        )
        writer = counts_df.writeStream.outputMode("update").foreachBatch(self._store)
        return start(writer, self._checkpoint, freshness)

    def read(self) -> DataFrame:
        """Read the counts as of the last committed batch."""
        return self._counts.read()

    def _store(self, changes_df: DataFrame, batch_id: int) -> None:
        if self._counts.has_merged(batch_id):
            # Spark commits a batch's state only when the batch is evaluated, so force evaluation even on a replay.
            changes_df.write.format("noop").mode("append").save()
        else:
            self._counts.merge(changes_df, batch_id)
