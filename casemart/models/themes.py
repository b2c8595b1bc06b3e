"""Cluster reviews into themes using their normalized embeddings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.batches import to_unit_vectors
from casemart.runtime import checkpoint, create_local_df, repartition_if_small
from casemart.sources.tables import Table

# K-means has converged when no centroid moves further than this in one iteration.
CONVERGENCE_TOLERANCE = 0.002
MAX_PASSES = 300


class ThemeModel:
    """A k-means model over L2-normalized embeddings, persisted as a table of centroids."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._centres = Table(spark, path, "cluster_id int, centre array<double>")

    def fit(self, embeddings_df: DataFrame, num_clusters: int = 20) -> None:
        """Cluster all rows, each of which needs a valid ``embedding``. Too few distinct vectors yield fewer themes."""
        centroids = (
            []
            if embeddings_df.isEmpty()
            else _fit_centroids(embeddings_df, num_clusters)
        )
        self._centres.replace(
            create_local_df(
                self.spark, enumerate(centroids), self._centres.schema
            ).coalesce(1)
        )

    def assign(self, embeddings_df: DataFrame) -> DataFrame:
        """Add the ``cluster_id`` of each row's nearest centroid and the Euclidean ``distance`` to it."""
        centroids = np.array(
            [row.centre for row in sorted(self._centres.read().collect())]
        )

        @F.arrow_udf("cluster_id int, distance double")
        def find_nearest_centroid(embeddings: pa.Array) -> pa.Array:
            unit_vectors = to_unit_vectors(embeddings)
            cluster_ids = (
                2 * unit_vectors @ centroids.T - (centroids**2).sum(axis=1)
            ).argmax(axis=1)
            distances = np.linalg.norm(unit_vectors - centroids[cluster_ids], axis=1)
            return pa.StructArray.from_arrays(
                [cluster_ids.astype(np.int32), distances], ["cluster_id", "distance"]
            )

        return embeddings_df.withColumn(
            "_theme", find_nearest_centroid("embedding")
        ).select(*embeddings_df.columns, "_theme.*")


def _fit_centroids(embeddings_df: DataFrame, num_clusters: int) -> list[list[float]]:
    vectors_df = repartition_if_small(embeddings_df, "row_id").select(
        array_to_vector("embedding").alias("vector")
    )
    normalized_df = (
        Normalizer(inputCol="vector", outputCol="features")
        .transform(vectors_df)
        .select("features")
    )
    # The default block solver fails when there are fewer distinct vectors than clusters.
    kmeans = KMeans(
        k=num_clusters,
        tol=CONVERGENCE_TOLERANCE,
        maxIter=MAX_PASSES,
        solver="row",
        seed=1,
    )
    return [
        centroid.tolist()
        for centroid in kmeans.fit(checkpoint(normalized_df)).clusterCenters()
    ]
