"""Cluster borrowers by behaviour for comparison with their self-declared segments."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thinfile.models.training_data import SEED, repartition_deterministically

# Behavioural features covering payments, income, spending and learning.
CLUSTER_FEATURES = (
    "bill_payment_timeliness_score",
    "income_stability_cv",
    "savings_ratio",
    "expense_to_income_ratio",
    "merchant_diversity_index",
    "overall_literacy_score",
    "modules_completed_count",
)


def fit_clusters(features: DataFrame, k: int = 5, seed: int = SEED) -> PipelineModel:
    """Fit k-means on the standardized cluster features of all borrowers. Segment and outcome are not used."""
    stages = [
        VectorAssembler(inputCols=list(CLUSTER_FEATURES), outputCol="behaviour"),
        StandardScaler(inputCol="behaviour", outputCol="standardised", withMean=True),
        # The default block solver fails when there are fewer distinct points than clusters.
        KMeans(
            k=k,
            seed=seed,
            solver="row",
            featuresCol="standardised",
            predictionCol="cluster_id",
        ),
    ]
    return Pipeline(stages=stages).fit(
        repartition_deterministically(features.select("user_id", *CLUSTER_FEATURES))
    )


def with_cluster(features: DataFrame, model: PipelineModel) -> DataFrame:
    """Add each borrower's `cluster_id`."""
    return model.transform(features).select(*features.columns, "cluster_id")


def cluster_profile(clustered_df: DataFrame) -> DataFrame:
    """Count borrowers per cluster and declared segment, ranking each cluster's segments by descending count."""
    cluster_window = Window.partitionBy("cluster_id")
    rank_window = cluster_window.orderBy(
        F.desc("user_count"), F.asc_nulls_last("segment")
    )
    return (
        clustered_df.groupBy("cluster_id", "segment")
        .agg(F.count("*").alias("user_count"))
        .withColumns(
            {
                "cluster_size": F.sum("user_count").over(cluster_window),
                "segment_rank": F.row_number().over(rank_window),
            }
        )
        .orderBy("cluster_id", "segment_rank")
    )
