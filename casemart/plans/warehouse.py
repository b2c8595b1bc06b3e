"""Warehouse table definitions and schemas."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.model import (
    DIMENSIONS,
    REPORTS,
    REVIEW_FIELDS,
    Dimension,
    string_columns_ddl,
)
from casemart.operators.star import join_dimensions
from casemart.search.concepts import IvfConceptIndex, ConceptIndex
from casemart.search.index import SearchIndex
from casemart.sources.csv_files import CORRUPT_RECORD_COLUMN
from casemart.sources.enriched_tables import EnrichedTable
from casemart.sources.tables import Table

_LINEAGE_SCHEMA = "row_id bigint, file_name string"
_ENRICHMENT_SCHEMA = "sentiment double, summary string"
_FOREIGN_KEY_SCHEMA = ", ".join(f"{dimension.key} bigint" for dimension in DIMENSIONS)

AUDIT_SCHEMA = (
    "report string, rows_before bigint, reviews_before bigint,"
    " rows_after bigint, reviews_after bigint, fact_rows bigint"
)


class RawTable(EnrichedTable):
    """The raw reviews table. Each load's malformed CSV records are stored too, but filtered out on read.

    This way the CSV is parsed only once, and the quarantine table is populated from a mostly null Parquet column.
    For rows enriched after ingestion, ``attempts`` holds the number of enrichment runs needed.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{_LINEAGE_SCHEMA}, {string_columns_ddl(REVIEW_FIELDS)}, {_ENRICHMENT_SCHEMA}, attempts int, {CORRUPT_RECORD_COLUMN} string"
        super().__init__(spark, path, schema)

    def read(self, through: int | None = None) -> DataFrame:
        return (
            super()
            .read(through)
            .filter(F.isnull(CORRUPT_RECORD_COLUMN))
            .drop(CORRUPT_RECORD_COLUMN)
        )

    def read_part(self, part: int) -> DataFrame:
        return (
            super()
            .read_part(part)
            .filter(F.isnull(CORRUPT_RECORD_COLUMN))
            .drop(CORRUPT_RECORD_COLUMN)
        )

    def read_malformed(self, part: int) -> DataFrame:
        """Return the malformed records of one load."""
        return super().read_part(part).filter(F.isnotnull(CORRUPT_RECORD_COLUMN))

    def put(self, df: DataFrame, part: int, replace: bool = False) -> None:
        """Write a partition, filling any missing CSV-specific or enrichment columns with nulls."""
        missing_columns = {
            "file_name",
            "sentiment",
            "summary",
            "attempts",
            CORRUPT_RECORD_COLUMN,
        } - set(df.columns)
        super().put(
            df.withColumns(dict.fromkeys(missing_columns, F.lit(None))), part, replace
        )


class Warehouse:
    """The three table layers under ``root``. All but the reports and enrichment runs are partitioned by ``load_no``.

    Bronze holds the raw reviews, silver the star schema and gold the reports. ``load_no`` and ``row_id`` together
    identify a review in every layer, because ``reference_id`` is not a reliable key.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

        def make_partitioned_table(name: str, schema: str) -> Table:
            return Table(spark, f"{root}/{name}", schema, "load_no")

        self.files = make_partitioned_table("bronze/files", "file_name string")
        self.quarantine = make_partitioned_table(
            "bronze/quarantine", f"file_name string, {CORRUPT_RECORD_COLUMN} string"
        )
        self.raw = RawTable(spark, f"{root}/bronze/raw")
        self.enrichment_runs = Table(
            spark,
            f"{root}/bronze/enrichment_runs",
            "load_no int, num_rows bigint",
            "run_no",
        )
        self.index = SearchIndex(spark, f"{root}/bronze/search")
        self.concepts = ConceptIndex(spark, f"{root}/bronze/concepts")
        self.concept_cells = IvfConceptIndex(spark, f"{root}/bronze/concept_cells")
        self.indexes = (self.index, self.concepts, self.concept_cells)

        self.dimensions = {
            dim: make_partitioned_table(f"silver/{dim.table_name}", dim.schema)
            for dim in DIMENSIONS
        }
        fact_schema = f"{_LINEAGE_SCHEMA}, reference_id string, {_FOREIGN_KEY_SCHEMA}, findings string, {_ENRICHMENT_SCHEMA}"
        self.fact = EnrichedTable(spark, f"{root}/silver/fact", fact_schema)
        self.rejects = make_partitioned_table(
            "silver/rejects",
            f"{_LINEAGE_SCHEMA}, {string_columns_ddl(REVIEW_FIELDS)}, reason string",
        )
        self.checks = make_partitioned_table(
            "silver/checks", "check_name string, subject string, value bigint"
        )

        self.reports = {
            report: Table(spark, f"{root}/gold/{report.name}", report.schema)
            for report in REPORTS
        }
        self.audits = make_partitioned_table("gold/audits", AUDIT_SCHEMA)

    def members(
        self, dimensions: Iterable[Dimension] = DIMENSIONS, through: int | None = None
    ) -> dict[Dimension, DataFrame]:
        """Read the dimension tables, optionally as of load ``through``."""
        return {dim: self.dimensions[dim].read(through) for dim in dimensions}

    def star(self, *columns: str, through: int | None = None) -> DataFrame:
        """Select ``columns`` from the fact table joined to its dimensions, optionally as of load ``through``."""
        dim_columns = set(columns) - set(self.fact.schema.names)
        dimensions = [
            dim
            for dim, table in self.dimensions.items()
            if dim_columns & set(table.schema.names)
        ]
        return join_dimensions(
            self.fact.read(through), self.members(dimensions, through), dim_columns
        ).select(*columns)

    def star_tables(self) -> dict[str, DataFrame]:
        """Return the raw, fact and dimension DataFrames, keyed by table name."""
        dimensions = {dim.table_name: df for dim, df in self.members().items()}
        return {"raw": self.raw.read(), "fact": self.fact.read(), **dimensions}

    def tables(self) -> dict[str, Table]:
        """Return all non-index tables, keyed by a layer-prefixed name such as ``silver_fact``."""
        bronze = [self.files, self.quarantine, self.raw, self.enrichment_runs]
        silver = [*self.dimensions.values(), self.fact, self.rejects, self.checks]
        gold = [*self.reports.values(), self.audits]
        return {
            "_".join(table.path.split("/")[-2:]): table
            for table in bronze + silver + gold
        }

    def create_views(self) -> None:
        """Register the current snapshot of each of the :meth:`tables` as a temporary view for ``spark.sql``."""
        for name, table in self.tables().items():
            table.read().createOrReplaceTempView(name)

    def report_tables(self) -> dict[str, DataFrame]:
        """Return the report DataFrames, keyed by report name."""
        return {report.name: table.read() for report, table in self.reports.items()}
