"""Estimate the odds that a denial is overturned, using logistic regression on review attributes."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.models.logistic import fit_coefficients
from casemart.operators.lookup import lookup_join, lookup_join_all
from casemart.operators.ordering import number_rows
from casemart.operators.outcomes import overturn_rates
from casemart.runtime import create_local_df, materialize, scratch_scope
from casemart.sources.tables import Table

ATTRIBUTES = (
    "report_year",
    "diagnosis_category",
    "treatment_category",
    "review_type",
    "age_range",
    "patient_gender",
)

_INTERCEPT = "(intercept)"


class OverturnModel:
    """Logistic regression with an intercept and one coefficient per attribute value, with no reference level dropped.

    Training minimizes log loss plus half the sum of squared coefficients (an L2 penalty), which shrinks the
    coefficients of rare values towards zero. Values unseen in training have no effect.
    """

    def __init__(
        self, spark: SparkSession, path: str, attributes: Sequence[str] = ATTRIBUTES
    ):
        self.spark = spark
        self._table = Table(
            spark,
            path,
            "term string, attribute string, num_reviews bigint, coefficient double",
        )
        # Terms are encoded as "attribute=value", or just "attribute" for a null value.
        self._terms = {
            name: F.concat_ws("=", F.lit(name), F.col(name).cast("string"))
            for name in attributes
        }

    def fit(self, cleaned_df: DataFrame) -> None:
        """Train on the upheld and overturned reviews in ``cleaned_df``, and persist the coefficients.

        The reviews are scanned once, to count each combination of values; see :func:`fit_coefficients`.
        """
        outcome_counts = overturn_rates(cleaned_df, *self._terms).select(
            F.monotonically_increasing_id(),
            F.array(*self._terms.values()),
            "num_decided",
            "num_overturned",
        )
        with scratch_scope(self.spark):
            combinations = materialize(
                outcome_counts.toDF("combination", "terms", "trials", "successes")
            )
            num_decided, num_overturned = (
                count or 0
                for count in combinations.groupBy().sum("trials", "successes").first()
            )
            intercept = math.log(
                (num_overturned + 0.5) / (num_decided - num_overturned + 0.5)
            )
            terms_df = create_local_df(self.spark, [], self._table.schema)
            if 0 < num_overturned < num_decided:
                intercept, terms_df = _fit_terms(combinations)
            intercept_df = create_local_df(
                self.spark,
                [(_INTERCEPT, _INTERCEPT, num_decided, intercept)],
                self._table.schema,
            )
            self._table.replace(intercept_df.unionByName(terms_df).hint("rebalance"))

    def odds_ratios(self) -> DataFrame:
        """Return the odds ratio for each attribute value. Empty unless both outcomes occurred in training."""
        terms_df = self._table.read().filter(F.col("attribute") != _INTERCEPT)
        attribute_value = F.get(F.split("term", "=", 2), 1).alias("attribute_value")
        return terms_df.select(
            "attribute",
            attribute_value,
            "num_reviews",
            F.exp("coefficient").alias("odds_ratio"),
        )

    def predict(self, cleaned_df: DataFrame) -> DataFrame:
        """Add each review's ``overturn_probability``, which is never null."""
        model_df = self._table.read()
        log_odds = F.lit(
            model_df.filter(F.col("attribute") == _INTERCEPT).first().coefficient
        )
        lookups = []
        for name in self._terms:
            coefficients_df = model_df.filter(F.col("attribute") == name).select(
                "term", "coefficient"
            )
            lookups.append(
                (coefficients_df.toDF(f"_{name}", f"_{name}_effect"), [f"_{name}"])
            )
            log_odds += F.coalesce(f"_{name}_effect", F.lit(0.0))
        encoded_df = cleaned_df.withColumns(
            {f"_{name}": term for name, term in self._terms.items()}
        )
        probability = (1 / (1 + F.exp(-log_odds))).alias("overturn_probability")
        return lookup_join_all(encoded_df, lookups, "left").select(
            *cleaned_df.columns, probability
        )


def _fit_terms(combinations: DataFrame) -> tuple[float, DataFrame]:
    """Fit the regression and return the intercept and a DataFrame with one coefficient row per term."""
    exploded_df = combinations.withColumn("term", F.explode("terms"))
    terms_df = number_rows(
        exploded_df.groupBy("term").agg(F.sum("trials").alias("num_reviews")), ["term"]
    )
    terms_df = materialize(
        terms_df.withColumn("number", (F.col("row_no") - 1).cast("int"))
    )
    indexed_df = lookup_join(
        exploded_df,
        terms_df.select("term", "number"),
        ["term"],
        spread_by="combination",
    )
    sorted_indices = F.sort_array(F.collect_list("number")).alias("terms")
    intercept, coefficients = fit_coefficients(
        indexed_df.groupBy("combination", "trials", "successes").agg(sorted_indices),
        terms_df.count(),
    )

    coefficients_table = pa.table(
        {
            "number": np.arange(len(coefficients), dtype=np.int32),
            "coefficient": coefficients,
        }
    )
    coefficients_df = terms_df.join(
        combinations.sparkSession.createDataFrame(coefficients_table), "number"
    )
    attribute = F.substring_index("term", "=", 1).alias("attribute")
    return intercept, coefficients_df.select(
        "term", attribute, "num_reviews", "coefficient"
    )
