"""Customer reports: retention, RFM scores, identity resolution and location at purchase time."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions import alias_columns
from tallyhouse.functions.dates import month_start, calendar_months_between
from tallyhouse.functions.measures import MONEY_TYPE, rounded_ratio, total
from tallyhouse.market import EXPORT_DATE, Market, open_market
from tallyhouse.model.cleaning import ITEMS, ORDERS
from tallyhouse.model.fact import (
    is_reportable_sale,
    order_lines,
    order_measures,
    revenue,
)
from tallyhouse.operators.components import find_connected_components
from tallyhouse.operators.history import join_as_of
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.ranking import order_statistics
from tallyhouse.session import checkpoint

_COHORT_KEYS = ["cohort_month", "month_offset"]


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly customer retention, with cohorts defined by first purchase month.

    Includes orders of any status.
    """
    lines = open_market(spark, folder).lines("customer_id", "order_date", "in_calendar")
    monthly_activity = (
        lines.filter("customer_id IS NOT NULL AND in_calendar")
        .select("customer_id", month_start("order_date").alias("month"))
        .distinct()
    )
    active_count = F.col("active_customers")
    return (
        _aggregate_by_cohort(
            monthly_activity, "customer_id", F.count("*").alias("active_customers")
        )
        .withColumn(
            "cohort_customers",
            F.max(active_count).over(Window.partitionBy("cohort_month")),
        )
        .withColumn(
            "retention_pct", rounded_ratio(active_count * 100, "cohort_customers", 1)
        )
        .orderBy(*_COHORT_KEYS)
    )


def person_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute cohort retention and cumulative revenue by person (``customer_unique_id``).

    A purchase from a second account counts as a repeat purchase. Every cohort has a row for each
    month through the latest purchase month across all cohorts.
    """
    person_key = "customer_unique_id"
    revenue_sum = total("revenue").alias("revenue")
    lines = open_market(spark, folder).sold_lines(person_key, "order_date", "revenue")
    monthly_activity = (
        lines.filter(F.isnotnull(person_key))
        .groupBy(person_key, month_start("order_date").alias("month"))
        .agg(revenue_sum)
    )
    cohorts = checkpoint(
        _aggregate_by_cohort(
            monthly_activity, person_key, F.count("*").alias("persons"), revenue_sum
        )
    )
    last_month = cohorts.select(
        F.max(F.add_months("cohort_month", "month_offset"))
    ).scalar()
    offsets = F.explode(
        F.sequence(F.lit(0), calendar_months_between("cohort_month", "last_month"))
    )
    month_spine = (
        cohorts.filter("month_offset = 0")
        .withColumn("last_month", last_month)
        .select("cohort_month", offsets, "persons")
        .toDF(*_COHORT_KEYS, "cohort_persons")
    )
    cumulative_window = Window.partitionBy("cohort_month").orderBy("month_offset")
    return month_spine.join(cohorts, _COHORT_KEYS, "left").select(
        *_COHORT_KEYS,
        F.zeroifnull("persons").alias("active_persons"),
        "cohort_persons",
        F.zeroifnull("revenue").alias("revenue"),
        F.sum("revenue")
        .over(cumulative_window)
        .cast(MONEY_TYPE)
        .alias("cumulative_revenue"),
    )


def _aggregate_by_cohort(
    df: DataFrame, customer_key: str, *measures: Column
) -> DataFrame:
    """Aggregate monthly customer activity by cohort month and month offset.

    The input has one row per customer and ``month``, so window partitions stay small regardless of
    order volume.
    """
    cohorts = df.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy(customer_key))
    )
    offset = calendar_months_between("cohort_month", "month").alias("month_offset")
    return cohorts.groupBy("cohort_month", offset).agg(*measures)


def purchase_profiles(market: Market, today: date) -> DataFrame:
    """Return recency in days, order count and revenue for each customer with a purchase."""
    return (
        market.sold_lines("customer_id", "order_id", "order_date", "revenue")
        .filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(today), F.max("order_date")).alias("recency_days"),
            F.count_distinct("order_id").alias("orders"),
            total("revenue").alias("revenue"),
        )
    )


def customer_rfm(
    spark: SparkSession, folder: str, today: date = EXPORT_DATE
) -> DataFrame:
    """Score customers from 1 to 5 on recency, frequency and monetary value using exact quintiles.

    A score increases by one for every 20% of customers that rank strictly lower, so ties get the
    same score. Four cutoffs per metric determine the scores without sorting the customers.
    """
    profiles = checkpoint(purchase_profiles(open_market(spark, folder), today))
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("orders"),
        "m_score": F.col("revenue"),
    }
    cutoffs = order_statistics(
        profiles.select(*alias_columns(metrics)),
        list(metrics),
        lambda num_customers: [
            F.ceil(num_customers * quintile / 5) for quintile in range(1, 5)
        ],
    )
    scores = {
        name: sum(
            ((metric > cutoff).cast("int") for cutoff in cutoffs.get(name, ())),
            F.lit(1),
        )
        for name, metric in metrics.items()
    }
    return profiles.withColumns(scores)


def customer_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group accounts linked by shared ``customer_unique_id`` values across all customer exports.

    Each connected component is identified by its smallest ``customer_id``.
    """
    exports = union_all(open_market(spark, folder).customer_exports())
    return find_connected_components(exports, "customer_id", "customer_unique_id")


def lines_with_location_at_purchase(market: Market) -> DataFrame:
    """Return order lines with the customer version as of the order date, plus ``current_state``."""
    current_state = F.max_by("customer_state", "is_current").over(
        Window.partitionBy("customer_id")
    )
    versions = market.customer_history().withColumn("current_state", current_state)
    orders = order_measures(market.cleaned(ORDERS))
    orders_with_location = join_as_of(orders, versions, "customer_id", "order_date")
    return order_lines(orders_with_location, market.cleaned(ITEMS))


def fact_customer_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order line with the customer's location at purchase time and current state."""
    version_cols = ("customer_id", "valid_from", "customer_city", "customer_state")
    lines = lines_with_location_at_purchase(open_market(spark, folder))
    return lines.select(
        "order_id", "order_item_id", "order_date", *version_cols, "current_state"
    )


def state_revenue_at_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Compare monthly revenue by customer state at purchase time and by current state.

    The difference is the revenue reattributed to other states when reporting on current addresses.
    """
    market = open_market(spark, folder)
    state_pair_revenue = (
        lines_with_location_at_purchase(market)
        .filter(F.isnotnull("customer_id") & is_reportable_sale(market.calendar_years))
        .groupBy(
            month_start("order_date").alias("order_month"),
            "customer_state",
            "current_state",
        )
        .agg(
            total(revenue()).alias("revenue"),
            F.count_if(F.col("customer_state") != F.col("current_state")).alias(
                "moved"
            ),
        )
    )
    is_purchase_state = F.col("basis") == "customer_state"
    return (
        state_pair_revenue.unpivot(
            ["order_month", "revenue", "moved"], None, "basis", "state"
        )
        .groupBy("order_month", "state")
        .agg(
            total(F.when(is_purchase_state, F.col("revenue"))).alias(
                "revenue_at_purchase"
            ),
            total(F.when(~is_purchase_state, F.col("revenue"))).alias(
                "revenue_current"
            ),
            F.sum(F.when(is_purchase_state, F.col("moved")).otherwise(0)).alias(
                "moved_lines"
            ),
        )
    )
