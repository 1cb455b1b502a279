"""K-means with multiple restarts to reduce sensitivity to initialisation."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame

from tallyhouse.session import run_in_parallel

_KMEANS_RUNS = 3


def with_clusters(
    features_df: DataFrame, n_clusters: int, output_col: str
) -> DataFrame:
    """Assign each row a cluster by its ``features``, using the lowest-cost of several fits."""

    def fit(seed: int) -> KMeansModel:
        return KMeans(k=n_clusters, seed=seed, tol=0.01, predictionCol=output_col).fit(
            features_df
        )

    models = run_in_parallel(features_df.sparkSession, fit, range(_KMEANS_RUNS))
    return min(models, key=lambda model: model.summary.trainingCost).transform(
        features_df
    )
