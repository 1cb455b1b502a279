"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.analytics.customers import purchase_profiles
from tallyhouse.learning.clustering import with_clusters
from tallyhouse.market import EXPORT_DATE, open_market
from tallyhouse.session import checkpoint

# A feature with a smaller standard deviation is constant apart from rounding error.
_MIN_STDDEV = 1e-12


def customer_segments(
    spark: SparkSession, folder: str, segments: int = 5, today: date = EXPORT_DATE
) -> DataFrame:
    """Return each buyer's purchase profile and segment, using k-means on standardised features."""
    profiles = checkpoint(purchase_profiles(open_market(spark, folder), today))
    features = [
        F.col("recency_days"),
        F.ln("orders"),
        F.log1p(F.greatest("revenue", F.lit(0))),
    ]
    stat_exprs = [
        F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in features
    ]
    n_customers, *feature_stats = profiles.select(F.count("*"), *stat_exprs).first()
    if not n_customers:
        return profiles.withColumn("segment", F.lit(0))
    standardised = [
        (feature - mean) / stddev if stddev > _MIN_STDDEV else F.lit(0.0)
        for feature, (mean, stddev) in zip(features, feature_stats, strict=True)
    ]
    features_df = profiles.withColumn(
        "features", array_to_vector(F.array(*standardised))
    )
    return with_clusters(features_df, segments, "segment").drop("features")
