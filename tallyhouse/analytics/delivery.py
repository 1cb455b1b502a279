"""Delivery reports: delivery times, late deliveries, backlog and the effect on review scores."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.measures import (
    great_circle_km,
    rounded_mean,
    rounded_ratio,
    true_fraction,
)
from tallyhouse.functions.text import trimmed
from tallyhouse.market import Market, open_market
from tallyhouse.model.cleaning import CUSTOMERS, ORDERS
from tallyhouse.model.fact import is_sale, order_measures
from tallyhouse.operators.joins import join_lookup

ZIP_COLUMNS = ("seller_zip_code_prefix", "customer_zip_code_prefix")


def delivery_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Compute average delivery days and late percentage by customer state, worst first.

    ``delivered_orders`` counts order lines. Lines without an estimated delivery date are excluded
    from the late percentage.
    """
    lines = open_market(spark, folder).lines(
        "customer_state", "delivery_days", "is_late"
    )
    percent_late = rounded_ratio(F.count_if("is_late") * 100, F.count("is_late"), 1)
    return (
        lines.filter("customer_state IS NOT NULL AND delivery_days IS NOT NULL")
        .groupBy("customer_state")
        .agg(
            rounded_mean("delivery_days", 1).alias("avg_delivery_days"),
            percent_late.alias("pct_late_deliveries"),
            F.count("*").alias("delivered_orders"),
        )
        .orderBy(F.desc_nulls_first("pct_late_deliveries"), "customer_state")
    )


def review_score_by_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Average the review scores of late and on-time deliveries. ``orders`` counts order lines."""
    lines = open_market(spark, folder).lines("is_late", "review_score")
    return (
        lines.filter("is_late IS NOT NULL AND review_score IS NOT NULL")
        .groupBy(
            F.when(F.col("is_late"), "late")
            .otherwise("on_time")
            .alias("delivery_outcome")
        )
        .agg(
            rounded_mean("review_score", 2).alias("avg_review_score"),
            F.count("*").alias("orders"),
        )
        .orderBy("delivery_outcome")
    )


def review_delay_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the Pearson correlation and regression slope of review score on delay, by category.

    Delay is in days past the estimated delivery date. Each order counts once per category.
    """
    date_cols = ("order_date", "delivery_days", "estimated_date")
    lines = open_market(spark, folder).lines(
        "order_id", "category_name_en", "review_score", *date_cols
    )
    orders = lines.select(
        "order_id",
        F.col("category_name_en").alias("category"),
        (F.col("delivery_days") - F.datediff("estimated_date", "order_date")).alias(
            "delay"
        ),
        F.col("review_score").alias("score"),
    ).filter("category IS NOT NULL AND delay IS NOT NULL AND score IS NOT NULL")
    delay_varies, score_varies = (
        F.min(name) < F.max(name) for name in ("delay", "score")
    )
    covariance = F.covar_pop("delay", "score")
    pearson = F.try_divide(covariance, F.stddev_pop("delay") * F.stddev_pop("score"))
    return (
        orders.distinct()
        .groupBy("category")
        .agg(
            F.count("*").alias("orders"),
            F.avg("delay").alias("avg_delay_days"),
            F.avg("score").alias("avg_review_score"),
            F.when(delay_varies & score_varies, pearson).alias("correlation"),
            F.when(delay_varies, F.try_divide(covariance, F.var_pop("delay"))).alias(
                "slope"
            ),
        )
    )


def with_distance(lines: DataFrame, market: Market) -> DataFrame:
    """Add the seller-to-customer ``distance_km`` based on ``ZIP_COLUMNS``, or null if unknown."""
    valid_locations = market.geography().filter("abs(lat) <= 90 AND abs(lng) <= 180")
    coords = valid_locations.select("zip_code_prefix", "lat", "lng")
    geocoded = lines.withColumns({zip_col: trimmed(zip_col) for zip_col in ZIP_COLUMNS})
    for zip_col, side in zip(ZIP_COLUMNS, ("from", "to"), strict=True):
        geocoded = join_lookup(
            geocoded, coords.toDF(zip_col, f"{side}_lat", f"{side}_lng"), zip_col
        )
    distance = great_circle_km("from_lat", "from_lng", "to_lat", "to_lng")
    return geocoded.select(*lines.columns, distance.alias("distance_km"))


def shipping_distance_bands(
    spark: SparkSession, folder: str, band_km: int = 250
) -> DataFrame:
    """Aggregate freight, delivery time and late rate of sold lines by distance band.

    Lines with an unknown distance are assigned to band -1.
    """
    market = open_market(spark, folder)
    lines = market.sold_lines(*ZIP_COLUMNS, "freight_value", "delivery_days", "is_late")
    band = (F.col("distance_km") / band_km).cast("int") * band_km
    return (
        with_distance(lines, market)
        .groupBy(F.coalesce(band, F.lit(-1)).alias("band_km"))
        .agg(
            F.count("*").alias("line_items"),
            F.avg("distance_km").alias("avg_distance_km"),
            (F.sum("freight_value").cast("double") / F.count("*")).alias("avg_freight"),
            F.avg("delivery_days").alias("avg_delivery_days"),
            true_fraction("is_late").alias("late_share"),
        )
    )


def open_order_backlog(
    spark: SparkSession,
    folder: str,
    first_day: date = date(2018, 1, 1),
    last_day: date = date(2019, 12, 31),
) -> DataFrame:
    """Count open (purchased but undelivered) and overdue orders by day and state.

    To avoid exploding orders into one row per open day, each order emits deltas when it opens,
    becomes overdue and is delivered. Running sums of the deltas give the daily counts.
    """
    market = open_market(spark, folder)
    orders = order_measures(market.cleaned(ORDERS)).filter(
        F.isnotnull("order_id") & is_sale()
    )
    end_exclusive = F.lit(last_day + timedelta(days=1))
    intervals = join_lookup(orders, market.cleaned(CUSTOMERS), "customer_id").select(
        F.coalesce("customer_state", F.lit("UNKNOWN")).alias("customer_state"),
        F.greatest("order_date", F.lit(first_day)).alias("opens"),
        F.least("delivery_date", end_exclusive).alias("closes"),
        F.coalesce(F.date_add("estimated_date", 1), end_exclusive).alias("due"),
    )
    deltas = intervals.filter("opens < closes").selectExpr(
        "customer_state",
        """stack(
            3,
            opens, 1, 0,
            least(greatest(due, opens), closes), 0, 1,
            closes, -1, -1
        ) AS (day, opened, fell_overdue)""",
    )
    state_window = Window.partitionBy("customer_state").orderBy("day")
    backlog = (
        deltas.groupBy("customer_state", "day")
        .agg(
            F.sum("opened").alias("opened"), F.sum("fell_overdue").alias("fell_overdue")
        )
        .select(
            "customer_state",
            "day",
            F.date_sub(F.lead("day").over(state_window), 1).alias("until"),
            F.sum("opened").over(state_window).alias("open_orders"),
            F.sum("fell_overdue").over(state_window).alias("overdue_orders"),
        )
    )
    return backlog.filter("open_orders > 0").select(
        F.explode(F.sequence("day", "until")).alias("snapshot_date"),
        "customer_state",
        "open_orders",
        "overdue_orders",
    )
