"""A sentiment model trained on reader ratings, as an alternative to a fixed lexicon."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.batches import to_list_array, get_parent_indices
from casemart.functions.text import summarize_text, tokens
from casemart.runtime import materialize, run_concurrently, scratch_scope
from casemart.sources.tables import Table

# Valid rating values: negative, neutral and positive.
TONES = (-1, 0, 1)

NUM_FOLDS = 4
RIDGE_PENALTY = 0.3

# Each solver task returns a gradient with one value per feature, so it needs this many rows to amortize the cost.
_ROWS_PER_TASK = 50_000


def mean_tones(ratings: DataFrame) -> DataFrame:
    """Average the valid ratings for each ``row_id`` as ``mean_tone``."""
    return (
        ratings.filter(F.col("tone").isin(*TONES))
        .groupBy("row_id")
        .agg(F.avg("tone").alias("mean_tone"))
    )


class ToneModel:
    """Ridge regression of the mean rating on bag-of-words features, hashed into ``num_features`` buckets.

    Each text is assigned to a fold by hash and is always scored out-of-fold, with weights trained on the other folds.
    A score therefore depends only on the text, with no leakage from the ratings of that text or its duplicates. Once
    fitted, the model can be used as the enricher for loads.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        # One weight per fold. The last feature index, which equals num_features, holds the intercepts.
        self._table = Table(spark, path, "feature int, weights array<double>")

    def __call__(self, df: DataFrame, text: str = "findings") -> DataFrame:
        return self.score(df, text).withColumn("summary", summarize_text(F.col(text)))

    def fit(
        self,
        rated_df: DataFrame,
        text: str = "findings",
        num_features: int = 1 << 18,
        max_iter: int = 40,
    ) -> None:
        """Train on all rows with non-null text and ``mean_tone``, and persist the weights."""
        hashed_df = _with_features(
            rated_df.select(text, "mean_tone").dropna(), text, num_features
        )
        normalized_df = Normalizer(
            inputCol="_features", outputCol="features"
        ).transform(hashed_df)

        def fit_fold(folds_df: DataFrame, holdout_fold: int) -> np.ndarray:
            training_df = folds_df.filter(F.col("fold") != holdout_fold)
            num_rows, label_stddev = training_df.agg(
                F.count("*"), F.stddev_pop("label")
            ).first()
            if not num_rows:
                return np.zeros(num_features + 1)
            # Spark regularizes the mean loss after scaling labels to unit standard deviation, so rescale the penalty.
            reg_param = RIDGE_PENALTY * label_stddev / num_rows
            ridge = LinearRegression(
                regParam=reg_param,
                standardization=False,
                solver="l-bfgs",
                maxIter=max_iter,
            )
            model = ridge.fit(training_df.coalesce(1 + num_rows // _ROWS_PER_TASK))
            return np.append(model.coefficients.toArray(), model.intercept)

        with scratch_scope(self.spark):
            label = F.col("mean_tone").alias("label")
            fold = _assign_fold(text).alias("fold")
            folds_df = materialize(normalized_df.select("features", label, fold))
            fit_jobs = [partial(fit_fold, folds_df, fold) for fold in range(NUM_FOLDS)]
            weights = np.column_stack(run_concurrently(self.spark, *fit_jobs))
        active_indices = np.append(
            np.flatnonzero(weights[:-1].any(axis=1)), num_features
        )
        weights_table = pa.table(
            {
                "feature": active_indices,
                "weights": to_list_array(weights[active_indices]),
            }
        )
        self._table.replace(self.spark.createDataFrame(weights_table).coalesce(1))

    def score(self, df: DataFrame, text: str = "findings") -> DataFrame:
        """Add a ``sentiment`` score in [-1, 1], which is null only when the text is null."""
        weights_table = self._table.read().toArrow()
        num_features = pc.max(weights_table["feature"]).as_py()
        weights = np.zeros((num_features + 1, NUM_FOLDS))
        weights[weights_table["feature"].to_numpy()] = np.asarray(
            pc.list_flatten(weights_table["weights"])
        ).reshape(-1, NUM_FOLDS)

        @F.arrow_udf("double")
        def predict(features: pa.Array, folds: pa.Array) -> pa.Array:
            fold_ids = folds.to_numpy()
            row_indices = get_parent_indices(features)
            contributions = weights[
                np.asarray(pc.list_flatten(features)), fold_ids[row_indices]
            ] / np.sqrt(np.bincount(row_indices)[row_indices])
            return pa.array(
                (
                    weights[-1, fold_ids]
                    + np.bincount(row_indices, contributions, len(features))
                ).clip(-1, 1)
            )

        prediction = predict(F.unwrap_udt("_features")["indices"], _assign_fold(text))
        scored_df = _with_features(df, text, num_features).withColumn(
            "sentiment", F.when(F.isnotnull(text), prediction)
        )
        return scored_df.drop("_features")


def _assign_fold(text: str) -> Column:
    return F.pmod(F.xxhash64(text), F.lit(NUM_FOLDS))


def _with_features(df: DataFrame, text: str, num_features: int) -> DataFrame:
    hashing_tf = HashingTF(
        numFeatures=num_features, binary=True, inputCol="_words", outputCol="_features"
    )
    return hashing_tf.transform(
        df.withColumn("_words", tokens(F.coalesce(text, F.lit(""))))
    ).drop("_words")
