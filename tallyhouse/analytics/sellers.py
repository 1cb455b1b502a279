"""Seller performance reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.measures import total
from tallyhouse.functions.text import as_time
from tallyhouse.market import Market, open_market
from tallyhouse.model.cleaning import ITEMS, ORDERS, SELLERS
from tallyhouse.model.fact import order_lines
from tallyhouse.operators.ranking import with_row_number

_SELLER_COLUMNS = ("seller_id", "seller_state")
_SECONDS_PER_DAY = 86_400


def seller_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Compute revenue, cancellations, late rate, review score and median delivery time per seller.

    Sellers are ranked by revenue within each state. Revenue covers sold lines; the other measures
    count each of the seller's orders once. The median is computed from a histogram of delivery
    days, which stays small for any seller.
    """
    seller_window = Window.partitionBy(*_SELLER_COLUMNS)
    cumulative_deliveries = F.sum("delivered").over(
        seller_window.orderBy("delivery_days")
    )
    histogram = _aggregate_by_delivery_days(open_market(spark, folder)).withColumn(
        "beyond_half",
        cumulative_deliveries * 2 - F.sum("delivered").over(seller_window),
    )
    lower_median = F.min(F.when(F.col("beyond_half") >= 0, F.col("delivery_days")))
    upper_median = F.min(F.when(F.col("beyond_half") > 0, F.col("delivery_days")))
    scorecards = histogram.groupBy(*_SELLER_COLUMNS).agg(
        total("revenue").alias("revenue"),
        F.sum("orders").alias("orders"),
        F.sum("canceled").alias("canceled_orders"),
        F.try_divide(F.sum("late"), F.sum("timed")).alias("late_share"),
        F.try_divide(F.sum("scores"), F.sum("reviews")).alias("avg_review_score"),
        ((lower_median + upper_median) / 2).alias("median_delivery_days"),
    )
    return with_row_number(
        scorecards,
        [F.desc("revenue"), "seller_id"],
        "state_rank",
        within=["seller_state"],
    )


def seller_handover_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each seller's late carrier handovers and the late deliveries they cause.

    A late delivery counts as ``late_through_seller`` if a handover at the deadline would have
    arrived on time with the same transit time. Lines with no deadline or handover time are excluded.
    """
    market = open_market(spark, folder)
    items = market.cleaned(ITEMS).withColumn("deadline", as_time("shipping_limit_date"))
    handover_delay = F.col("order_delivered_carrier_date") - F.col("deadline")
    seconds_overdue = F.when(
        handover_delay.cast("bigint") > 0, handover_delay.cast("bigint")
    )
    delivered_at = F.col("order_delivered_customer_date")
    is_late, is_late_without_delay = (
        F.to_date(arrival) > F.to_date("order_estimated_delivery_date")
        for arrival in (delivered_at, delivered_at - handover_delay)
    )
    return (
        order_lines(market.cleaned(ORDERS), items)
        .filter(handover_delay.isNotNull())
        .groupBy("seller_id")
        .agg(
            F.count("*").alias("line_items"),
            F.count(seconds_overdue).alias("late_handovers"),
            (F.avg(seconds_overdue) / _SECONDS_PER_DAY).alias("avg_days_overdue"),
            F.count_if(is_late).alias("late_deliveries"),
            F.count_if(is_late & ~is_late_without_delay).alias("late_through_seller"),
        )
        .join(market.cleaned(SELLERS), "seller_id", "semi")
    )


def _aggregate_by_delivery_days(market: Market) -> DataFrame:
    order_cols = (
        "order_id",
        "order_status",
        "delivery_days",
        "is_late",
        "review_score",
    )
    return (
        market.lines(*_SELLER_COLUMNS, *order_cols, "is_sold", "revenue")
        .filter("seller_id IS NOT NULL")
        .groupBy(*_SELLER_COLUMNS, *order_cols)
        .agg(F.sum(F.when(F.col("is_sold"), F.col("revenue"))).alias("revenue"))
        .groupBy(*_SELLER_COLUMNS, "delivery_days")
        .agg(
            F.sum("revenue").alias("revenue"),
            F.count("*").alias("orders"),
            F.count_if(F.col("order_status") == "canceled").alias("canceled"),
            F.count("delivery_days").alias("delivered"),
            F.count_if("is_late").alias("late"),
            F.count("is_late").alias("timed"),
            F.sum("review_score").alias("scores"),
            F.count("review_score").alias("reviews"),
        )
    )
