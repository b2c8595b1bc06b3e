"""Batch matching of free-text searches against rows."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.functions.membership import filter_array_by_values
from casemart.functions.text import tokens
from casemart.model import string_columns_ddl
from casemart.operators.lookup import lookup_join
from casemart.runtime import collect_at_most, create_local_df, materialize

# Makes a query require all of its terms instead of any. The operator itself is not a search term.
AND_OPERATOR = " AND "

# Maps each document attribute to the saved search column that holds its filter value.
SAVED_FILTERS = {"report_year": "filter_year", "diagnosis_category": "filter_category"}

# Term skew cannot be measured up front on a stream, so every term is salted across this many buckets.
_STREAM_SALT_BUCKETS = 32


class SearchBatch:
    """A batch of searches, given as rows of ``search_id`` and ``query_text`` and evaluated in a single pass.

    ``filters`` maps a document attribute to the search column holding its equality filter value, where null means
    no filter. A row matches if it passes the filters and its text contains any of the search's terms, or all of them
    if the query uses ``AND``. With ``plain``, ``AND`` is treated as an ordinary term.
    """

    def __init__(
        self,
        searches: DataFrame,
        filters: Mapping[str, str] | None = None,
        max_inline_terms: int = 2_000,
        plain: bool = False,
    ):
        self.filters = dict(filters or {})
        self.max_inline_terms = max_inline_terms
        terms = F.array_distinct(tokens(F.coalesce("query_text", F.lit(""))))
        needs_all = F.lit(False)
        if not plain:
            terms = F.array_remove(terms, AND_OPERATOR.strip().lower())
            needs_all = F.coalesce(
                F.col("query_text").contains(AND_OPERATOR), F.lit(False)
            ) & (F.size(terms) > 0)
        self.searches = searches.withColumns({"terms": terms, "needs_all": needs_all})

    @classmethod
    def of_one(
        cls, spark: SparkSession, query: str, filter_values: Mapping[str, str]
    ) -> SearchBatch:
        """Create a batch of one search, with ``search_id`` 0 and ``filter_values`` as its equality filters."""
        filters = {attribute: f"wanted_{attribute}" for attribute in filter_values}
        schema = (
            f"search_id bigint, {string_columns_ddl(['query_text', *filters.values()])}"
        )
        return cls(
            create_local_df(
                spark, [(0, query, *map(str, filter_values.values()))], schema
            ),
            filters,
        )

    @cached_property
    def terms(self) -> list[str] | None:
        """The distinct terms of all searches, for prefiltering, or None if the batch exceeds ``max_inline_terms``."""
        rows = collect_at_most(
            self.searches.select(F.explode("terms")), self.max_inline_terms
        )
        return None if rows is None else sorted({term for (term,) in rows})

    def searched(self, tokens_col: str) -> Column:
        """Filter the array column ``tokens_col`` to the batch's terms, unless there are too many to inline."""
        return (
            F.col(tokens_col)
            if self.terms is None
            else filter_array_by_values(tokens_col, self.terms)
        )

    def by_term(self) -> DataFrame:
        """Return one row per search and ``term``, with the search's filters and the number of terms ``required``."""
        required = (
            F.when(F.col("needs_all"), F.size("terms")).otherwise(1).alias("required")
        )
        return self.searches.select(
            "search_id",
            "terms",
            required,
            *self.filters.values(),
            F.explode("terms").alias("term"),
        )

    def join_terms(self, rows: DataFrame, search_terms: DataFrame) -> DataFrame:
        """Join ``rows`` to ``search_terms`` on ``term`` and apply each search's filters."""
        return self.pair_terms(rows, search_terms).filter(self.passes_filters())

    def pair_terms(self, rows: DataFrame, search_terms: DataFrame) -> DataFrame:
        """Join ``rows`` to ``search_terms`` on ``term`` without applying the filters."""
        if self.terms is not None:
            joined = rows.join(F.broadcast(search_terms), "term")
        elif rows.isStreaming:
            salted_rows = rows.withColumn(
                "_salt", F.pmod(F.hash("row_id"), F.lit(_STREAM_SALT_BUCKETS))
            )
            replicated_terms = search_terms.withColumn(
                "_salt",
                F.explode(F.sequence(F.lit(0), F.lit(_STREAM_SALT_BUCKETS - 1))),
            )
            joined = salted_rows.join(replicated_terms, ["term", "_salt"]).drop("_salt")
        else:
            joined = lookup_join(rows, materialize(search_terms), ["term"])
        return joined

    def passes_filters(self) -> Column:
        """Return a predicate that checks a joined row against its search's filters."""
        conditions = [
            F.isnull(filter_col) | (F.col(filter_col) == F.col(attribute))
            for attribute, filter_col in self.filters.items()
        ]
        return reduce(and_, conditions, F.lit(True))

    def matches(self, rows: DataFrame, text_col: str = "findings") -> DataFrame:
        """Return each row once per matching search, with ``search_id`` and the number of ``matched_terms``.

        The join yields one row per shared term and is deduplicated by keeping the term that sorts first. This avoids
        an aggregation, so deduplication needs no shuffle or streaming state.
        """
        # For a nullable array or a plain explode, Spark would add a filter that tokenizes each text a second time.
        document_terms = (
            rows.withColumn("_held", tokens(F.coalesce(text_col, F.lit(""))))
            .withColumn("_held", F.array_distinct(self.searched("_held")))
            .withColumn("term", F.explode_outer("_held"))
        )
        shared_terms = F.array_intersect("_held", "terms")
        return (
            self.join_terms(document_terms, self.by_term())
            .filter(
                (F.col("term") == F.array_min(shared_terms))
                & (F.size(shared_terms) >= F.col("required"))
            )
            .select(
                "search_id", *rows.columns, F.size(shared_terms).alias("matched_terms")
            )
        )
