"""L2-regularized logistic regression on categorical attributes, using sparse L-BFGS over pre-aggregated counts."""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from casemart.runtime import materialize

MAX_PASSES = 5_000

# Each solver task returns a gradient with one value per term, so it needs this many rows to amortize the cost.
_ROWS_PER_TASK = 200_000


def fit_coefficients(
    combinations: DataFrame, num_terms: int
) -> tuple[float, np.ndarray]:
    """Fit the intercept and per-term coefficients, minimizing log loss plus half the sum of squared coefficients.

    Each row of ``combinations`` has ``terms`` (ascending, zero-based term indices), ``trials`` and ``successes``.
    """
    outcomes = F.expr(
        "stack(2, 1D, successes, 0D, trials - successes) AS (label, weight)"
    )
    training_df = combinations.select(
        _one_hot("terms", num_terms).alias("features"), outcomes
    ).filter("weight > 0")
    training_df = materialize(training_df)
    num_rows, num_trials = training_df.agg(F.count("*"), F.sum("weight")).first()

    # With a loss tolerance of zero, the solver iterates until the gradient vanishes.
    estimator = LogisticRegression(
        family="binomial",
        weightCol="weight",
        regParam=1 / num_trials,
        standardization=False,
        tol=0,
        maxIter=MAX_PASSES,
    )
    model = estimator.fit(training_df.coalesce(1 + num_rows // _ROWS_PER_TASK))
    if model.summary.totalIterations >= MAX_PASSES:
        raise RuntimeError(f"The fit did not settle in {MAX_PASSES} passes.")
    return model.intercept, model.coefficients.toArray()


def _one_hot(indices_col: str, size: int) -> Column:
    """Build a sparse vector with ones at the given indices. JSON is the only way to construct one in an expression."""
    fields = {"type": F.lit(0), "size": F.lit(size), "indices": F.col(indices_col)}
    fields["values"] = F.array_repeat(F.lit(1.0), F.size(indices_col))
    vector_struct = F.struct(
        *(value.alias(name) for name, value in fields.items())
    ).alias("vector")
    return F.from_json(
        F.to_json(F.struct(vector_struct)), StructType().add("vector", VectorUDT())
    )["vector"]
