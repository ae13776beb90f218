"""Train the centroids of an inverted file (IVF) vector index and assign vectors to its cells."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thinfile.models.training_data import SEED, repartition_deterministically
from thinfile.operators.search import nearest_cells
from thinfile.session import checkpoint


def fit_centroids(
    vectors: DataFrame, key: str, num_cells: int = 4, seed: int = SEED
) -> np.ndarray:
    """Fit cosine k-means on all the valid vectors in `embedding` and return unit-length centroids, one per row.

    Returns fewer than `num_cells` centroids if the vectors have fewer distinct directions.
    """
    if vectors.isEmpty():
        return np.empty((0, 0))
    train_df = repartition_deterministically(vectors.select(key, "embedding"), key)
    unscaled_df = train_df.select(
        array_to_vector(F.col("embedding").cast("array<double>")).alias("unscaled")
    )
    normalized_df = Normalizer(inputCol="unscaled", outputCol="features").transform(
        unscaled_df
    )
    centroids = np.array(
        KMeans(k=num_cells, seed=seed, distanceMeasure="cosine")
        .fit(normalized_df)
        .clusterCenters()
    )
    return centroids / np.linalg.norm(centroids, axis=1, keepdims=True)


def assign_cells(vectors: DataFrame, key: str, centroids: np.ndarray) -> DataFrame:
    """Assign each vector to its nearest cell, returning the `cell_id`, centroid `similarity` and `cell_size`."""
    assignments = checkpoint(
        vectors.select(key, F.inline_outer(nearest_cells("embedding", centroids)))
    )
    # Broadcast the sizes (one row per centroid) to avoid shuffling an entire cell into a single task.
    cell_sizes = assignments.groupBy("cell_id").agg(F.count("*").alias("cell_size"))
    return assignments.join(F.broadcast(cell_sizes), "cell_id").select(
        key, "cell_id", "similarity", "cell_size"
    )
