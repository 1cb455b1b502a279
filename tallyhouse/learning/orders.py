"""Order-level predictions of delivery time, late delivery and low review scores.

Each model trains on orders purchased before a cutoff date and scores the rest. A scored order's
actual outcome is returned with the prediction but is never used as an input. Order features are
aggregated from the order's shipments, one per seller.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.analytics.delivery import ZIP_COLUMNS, with_distance
from tallyhouse.learning import SCORING_START_DATE
from tallyhouse.learning.features import Grouping, with_features
from tallyhouse.market import Market, open_market
from tallyhouse.session import checkpoint, written

_REGULARISATION = 0.001

_TIMING_COLUMNS = ("estimated_date", "delivery_days", "is_late")
_ORDER_COLUMNS = ("order_id", "order_date", "is_past", *_TIMING_COLUMNS)
_SHIPPING_COLUMNS = ("seller_state", "customer_state", "payment_type")


def predict_late_delivery(
    spark: SparkSession, folder: str, scoring_starts: date = SCORING_START_DATE
) -> DataFrame:
    """Predict each new order's probability of late delivery from purchase-time features."""
    shipments = _build_shipments(
        open_market(spark, folder), scoring_starts, _SHIPPING_COLUMNS
    )
    return _predict_probabilities(
        _with_shipping_features(shipments), "is_late", "late_probability"
    )


def predict_delivery_days(
    spark: SparkSession, folder: str, scoring_starts: date = SCORING_START_DATE
) -> DataFrame:
    """Predict each new order's days to delivery from purchase-time features.

    The model is fitted on log days with a Huber loss, so it targets the typical delivery time and
    is robust to incorrect dates. Without training data, it falls back to the estimate given to the
    customer.
    """
    market = open_market(spark, folder)
    shipments = _build_shipments(
        market, scoring_starts, (*_SHIPPING_COLUMNS, *ZIP_COLUMNS)
    )
    features_df = _with_shipping_features(
        with_distance(shipments, market), F.max("distance_km")
    )
    score = _fit_linear_score(
        LinearRegression(regParam=_REGULARISATION, loss="huber"),
        features_df,
        _log_delivery_days(),
    )
    days = _estimated_delivery_days() if score is None else F.expm1(score)
    predicted_days = F.round(F.greatest(days, F.lit(0.0)), 4).alias("predicted_days")
    return features_df.filter("NOT is_past").select(
        "order_id", "delivery_days", predicted_days
    )


def predict_low_review(
    spark: SparkSession, folder: str, scoring_starts: date = SCORING_START_DATE
) -> DataFrame:
    """Predict a delivered order's probability of a review score <= 2 from its delay and sellers."""
    score = F.col("review_score")
    delivered = (
        _build_shipments(open_market(spark, folder), scoring_starts, ["review_score"])
        .filter("delivery_days IS NOT NULL")
        .withColumn("is_low", score <= 2)
    )
    delay = F.greatest(F.col("delivery_days") - _estimated_delivery_days(), F.lit(0))
    measures = [F.max("is_late").cast("int"), F.max(delay), F.sum("lines")]
    is_low = F.col("is_low").cast("int")
    features_df = _build_order_features(
        delivered, is_low, [["seller_id"]], measures, "is_low"
    )
    return _predict_probabilities(features_df, "is_low", "low_probability")


def _build_shipments(
    market: Market, scoring_starts: date, extra_cols: Sequence[str]
) -> DataFrame:
    """Aggregate order lines to one row per order and seller, with line count and total freight."""
    shipment_cols = (
        "order_id",
        "seller_id",
        "order_date",
        *_TIMING_COLUMNS,
        *extra_cols,
    )
    return (
        market.lines(*shipment_cols, "freight_value")
        .groupBy(*shipment_cols)
        .agg(F.count("*").alias("lines"), F.sum("freight_value").alias("freight"))
        .withColumn("is_past", F.col("order_date") < scoring_starts)
    )


def _log_delivery_days() -> Column:
    """Return log1p of delivery days, treating deliveries dated before purchase as zero days."""
    return F.log1p(
        F.when(F.col("delivery_days") < 0, 0).otherwise(F.col("delivery_days"))
    )


def _estimated_delivery_days() -> Column:
    return F.datediff("estimated_date", "order_date")


def _with_shipping_features(shipments: DataFrame, *extra_measures: Column) -> DataFrame:
    groupings = [
        ["seller_id"],
        ["customer_state"],
        ["seller_state", "customer_state"],
        ["payment_type"],
        [F.month("order_date")],
    ]
    measures = [
        F.max(_estimated_delivery_days()),
        F.sum("freight"),
        F.sum("lines"),
        F.count("*"),
        F.avg((F.col("seller_state") == F.col("customer_state")).cast("int")),
        *extra_measures,
    ]
    return _build_order_features(shipments, _log_delivery_days(), groupings, measures)


def _build_order_features(
    shipments: DataFrame,
    target: Column,
    groupings: Sequence[Grouping],
    measures: Sequence[Column],
    *extra_cols: str,
) -> DataFrame:
    order_cols = (*_ORDER_COLUMNS, *extra_cols)
    training_target = F.when(F.col("is_past"), target)
    return checkpoint(
        with_features(
            written(shipments), order_cols, training_target, groupings, measures
        )
    )


def _fit_linear_score(
    estimator: Estimator, features_df: DataFrame, label: Column
) -> Column | None:
    """Fit ``label`` on past orders and return the linear score, or None without training data.

    The score is a native column expression, so scoring uses codegen and sends no model to the
    executors. Features are mean-centred first because the Huber solver does not centre them.
    """
    training_df = features_df.filter("is_past").select(
        "features", label.cast("double").alias("label")
    )
    training_df = training_df.filter("label IS NOT NULL")
    means = (
        training_df.select(F.posexplode("features")).groupBy("pos").avg("col").collect()
    )
    if not means:
        return None
    centred = [F.col("features")[pos] - round(mean, 6) for pos, mean in sorted(means)]
    model = estimator.fit(
        training_df.withColumn("features", array_to_vector(F.array(*centred)))
    )
    weights = model.coefficients.toArray().tolist()
    return (
        sum(value * weight for value, weight in zip(centred, weights)) + model.intercept
    )


def _predict_probabilities(
    features_df: DataFrame, label_col: str, output_col: str
) -> DataFrame:
    estimator = LogisticRegression(regParam=_REGULARISATION, family="binomial")
    log_odds = _fit_linear_score(estimator, features_df, F.col(label_col))
    probability = F.lit(0.5) if log_odds is None else 1 / (1 + F.exp(-log_odds))
    return features_df.filter("NOT is_past").select(
        "order_id", label_col, F.round(probability, 6).alias(output_col)
    )
