"""Predict a review's diagnosis category from its findings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casemart.functions.cleaning import UNSPECIFIED
from casemart.functions.text import SENTENCE_PATTERN, tokens
from casemart.operators.lookup import lookup_join
from casemart.runtime import materialize, repartition_if_small
from casemart.sources.tables import Table

# A term is selected as a feature for a label if they co-occur at least MIN_SUPPORT times and
# (posterior - prior) / (1 - prior) exceeds MIN_STRENGTH. The posterior is smoothed with PRIOR_ROWS pseudo-counts.
MIN_SUPPORT = 3
PRIOR_ROWS = 5
MIN_STRENGTH = 0.1

# Evidence is stored as fixed-point integers so that sums, and therefore ties, do not depend on summation order.
_EVIDENCE_UNIT = 1e-6

# Sentinel term added to every text. It counts the rows per label and supplies the fallback when no feature matches.
_ANY_TEXT = ""

_FEATURE_COLUMNS = ["term", "in_opening"]


class DiagnosisModel:
    """A text classifier that combines per-term label weights using noisy-OR (Pearl, 1988).

    Unlike naive Bayes, it ignores the many uninformative terms that would outweigh the few naming a condition.
    Terms in the first sentence are separate features, since later sentences also mention other conditions.
    Training is two aggregations and inference is a join, so it scales to large vocabularies and label sets.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        label_col: str = "diagnosis_category",
        text: str = "findings",
    ):
        self.label = label_col
        self.text = text
        self._clues = Table(
            spark,
            path,
            "term string, in_opening boolean, label string, evidence bigint",
        )

    def fit(self, cleaned_df: DataFrame) -> None:
        """Train on the cleaned reviews with non-null text and a specified label, and persist the term weights."""
        training_df = cleaned_df.select(
            F.col(self.label).alias("label"), self.text
        ).dropna()
        labeled_df = repartition_if_small(
            training_df.filter(~F.col("label").isin(UNSPECIFIED, ""))
        )
        term_counts = materialize(
            self._words(labeled_df, "label").groupBy(*_FEATURE_COLUMNS, "label").count()
        )

        label_counts = term_counts.filter(F.col("term") == _ANY_TEXT)
        label_priors = label_counts.select(
            "label",
            (F.col("count") / label_counts.agg(F.sum("count")).scalar()).alias(
                "usual_share"
            ),
        )
        prior = F.col("usual_share")
        doc_freq = F.sum("count").over(Window.partitionBy(*_FEATURE_COLUMNS))
        posterior = (F.col("count") + PRIOR_ROWS * prior) / (doc_freq + PRIOR_ROWS)
        term_weights = (
            lookup_join(
                term_counts, materialize(label_priors), ["label"], spread_by="term"
            )
            .withColumn("strength", F.try_divide(posterior - prior, 1 - prior))
            .filter(
                (F.col("count") >= MIN_SUPPORT) & (F.col("strength") > MIN_STRENGTH)
            )
            .select(
                *_FEATURE_COLUMNS,
                "label",
                (-F.log1p(-F.col("strength")) / _EVIDENCE_UNIT).alias("evidence"),
            )
        )
        most_frequent_label = label_counts.orderBy(F.desc("count"), "label").limit(1)
        self._clues.replace(
            term_weights.union(
                most_frequent_label.select(*_FEATURE_COLUMNS, "label", F.lit(0))
            )
        )

    def suggest(self, df: DataFrame) -> DataFrame:
        """Add the predicted label per ``row_id`` as ``suggestion``. Null only for null text or no training data."""
        terms_df = self._words(
            repartition_if_small(df.filter(F.isnotnull(self.text)), "row_id"), "row_id"
        )
        predictions = (
            lookup_join(terms_df, self._clues.read(), _FEATURE_COLUMNS)
            .groupBy("row_id", "label")
            .agg(F.sum("evidence").alias("evidence"))
            .groupBy("row_id")
            .agg(
                F.min_by("label", F.struct(-F.col("evidence"), "label")).alias(
                    "suggestion"
                )
            )
        )
        return df.join(predictions, "row_id", "left")

    def _words(self, df: DataFrame, key_col: str) -> DataFrame:
        def get_distinct_tokens(text: Column | str) -> Column:
            return F.array_distinct(tokens(text))

        all_terms = F.array_append(get_distinct_tokens(self.text), _ANY_TEXT)
        first_sentence_terms = get_distinct_tokens(
            F.regexp_extract(self.text, SENTENCE_PATTERN, 0)
        )
        term_arrays = F.explode(
            F.create_map(F.lit(False), all_terms, F.lit(True), first_sentence_terms)
        ).alias("in_opening", "terms")
        return df.select(key_col, term_arrays).select(
            key_col, "in_opening", F.explode("terms").alias("term")
        )
