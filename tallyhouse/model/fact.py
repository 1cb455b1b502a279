"""The order-line fact table: one row for each cleaned item of a cleaned order.

Payment and review columns describe the whole order and repeat on each of its lines. Never sum
``payment_value`` over lines; use ``revenue`` for line-level amounts.
"""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import date_key, date_key_to_month_key
from tallyhouse.functions.measures import MONEY_TYPE, total
from tallyhouse.functions.text import parse_number
from tallyhouse.model.dimensions import CALENDAR_YEARS, in_calendar
from tallyhouse.operators.joins import join_lookup, resolve_foreign_key
from tallyhouse.sources.tables import Table

FACT_ORDERS = Table(
    "fact_orders",
    keys=("order_id", "order_item_id"),
    surrogate_key="order_key",
    partition_by="order_month",
    insert_only=("first_run_date",),
)

DIMENSION_NAMES = ("customer", "product", "seller")
ORDER_STATE_COLUMNS = (
    "order_status",
    "order_date_key",
    "delivery_date_key",
    "delivery_days",
    "is_late",
)
PAYMENT_COLUMNS = ("payment_value", "payment_type", "installments")
LINE_VALUE_COLUMNS = (
    "order_date_key",
    "delivery_date_key",
    "order_status",
    "price",
    "freight_value",
    *PAYMENT_COLUMNS,
    "review_score",
    "delivery_days",
    "is_late",
)
LINE_COLUMNS = (
    *FACT_ORDERS.keys,
    "customer_id",
    "product_id",
    "seller_id",
    *LINE_VALUE_COLUMNS,
)

# Order statuses that generate no revenue.
UNSOLD_STATUSES = ("canceled", "unavailable")


def revenue() -> Column:
    """Return a line's revenue: price plus freight."""
    return (F.col("price") + F.col("freight_value")).cast(MONEY_TYPE)


def is_sale() -> Column:
    """Return whether the order status counts as a sale, or null if the status is null."""
    return ~F.col("order_status").isin(*UNSOLD_STATUSES)


def is_reportable_sale(years: Iterable[int] = CALENDAR_YEARS) -> Column:
    """Return whether the order counts in reports: a sale in one of the calendar's ``years``."""
    return is_sale() & in_calendar("order_date", years)


def order_month() -> Column:
    """Derive the fact table's partition column from the order date key."""
    return date_key_to_month_key(F.col("order_date_key")).alias(
        FACT_ORDERS.partition_by
    )


def payment_totals(payments: DataFrame) -> DataFrame:
    """Sum payments per order, taking the type and installments from payment number 1.

    If several sequence numbers parse as 1, such as '1' and '01', the maximum values are used.
    """
    flagged_payments = payments.filter("order_id IS NOT NULL").withColumn(
        "is_main",
        (F.col("payment_sequential") == "1")
        | (parse_number("payment_sequential") == 1),
    )
    is_main = F.col("is_main")
    return flagged_payments.groupBy("order_id").agg(
        F.count("*").alias("payments"),
        total("payment_value").alias("payment_value"),
        F.max(F.when(is_main, F.col("payment_type"))).alias("payment_type"),
        F.max(F.when(is_main, F.col("payment_installments"))).alias("installments"),
    )


def review_scores(reviews: DataFrame) -> DataFrame:
    """Return the score of each reviewed order."""
    return reviews.select("order_id", "review_score")


def order_measures(orders: DataFrame) -> DataFrame:
    """Derive dates, date keys, delivery days and lateness from cleaned orders, by calendar day."""
    order_date = F.to_date("order_purchase_timestamp")
    delivery_date = F.to_date("order_delivered_customer_date")
    estimated_date = F.to_date("order_estimated_delivery_date")
    return orders.select(
        "order_id",
        "customer_id",
        "order_status",
        order_date.alias("order_date"),
        delivery_date.alias("delivery_date"),
        estimated_date.alias("estimated_date"),
        date_key(order_date).alias("order_date_key"),
        date_key(delivery_date).alias("delivery_date_key"),
        F.datediff(delivery_date, order_date).alias("delivery_days"),
        (delivery_date > estimated_date).alias("is_late"),
    )


def order_lines(
    orders: DataFrame,
    items: DataFrame,
    order_level_dfs: Sequence[DataFrame] = (),
    customer: DataFrame | None = None,
    product: DataFrame | None = None,
    seller: DataFrame | None = None,
) -> DataFrame:
    """Join items to their ``order_measures``, to tables with one row per order, and to dimensions.

    A foreign key with no match in a supplied dimension is set to null, and the line is kept.
    Order-level joins run before the item join, when there are fewer rows and no skew on order id.
    """
    for df in order_level_dfs:
        orders = orders.join(df, "order_id", "left")
    if customer is not None:
        orders = resolve_foreign_key(orders, customer, "customer_id")
    if product is not None:
        items = resolve_foreign_key(items, product, "product_id")
    if seller is not None:
        items = resolve_foreign_key(items, seller, "seller_id")
    return join_lookup(items, orders, "order_id", "inner")


def to_fact_rows(lines: DataFrame, run_date: date) -> DataFrame:
    """Project lines to the fact schema, with surrogate dimension keys and the partition column."""
    return lines.select(
        *FACT_ORDERS.keys,
        *(f"{name}_key" for name in DIMENSION_NAMES),
        *LINE_VALUE_COLUMNS,
        F.lit(run_date).alias("first_run_date"),
        order_month(),
    )
