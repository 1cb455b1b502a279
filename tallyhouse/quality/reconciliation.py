"""Reconciliation of raw order lines to reported revenue, and of billed amounts to payments."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.measures import MONEY_TYPE, total
from tallyhouse.market import Market, RawMarket, open_market
from tallyhouse.model.cleaning import ITEMS, ORDERS, PAYMENTS
from tallyhouse.model.fact import (
    is_sale,
    is_reportable_sale,
    order_measures,
    payment_totals,
    revenue,
)
from tallyhouse.operators.joins import join_lookup, union_all
from tallyhouse.plans.control import EARLIER_LOAD_DATE
from tallyhouse.session import from_records
from tallyhouse.sources.raw import source_as_of

LINE_OUTCOMES = (
    "duplicate",
    "no_price",
    "no_order",
    "not_sold",
    "outside_calendar",
    "reported",
)


def line_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Break down raw order line counts and amounts into six outcomes that sum to the export.

    The amount for the 'reported' outcome equals the revenue shown in the reports.
    """
    market = open_market(spark, folder)
    amount = (F.zeroifnull("price") + F.col("freight_value")).cast(MONEY_TYPE)
    deduplicated_lines = (
        ITEMS.typed(market.raw(ITEMS.source))
        .groupBy(*ITEMS.keys)
        .agg(
            F.min_by(F.isnotnull("price"), "row_no").alias("has_price"),
            F.min_by(amount, "row_no").alias("amount"),
            (F.count("*") - 1).alias("duplicates"),
            (F.sum(amount) - F.min_by(amount, "row_no"))
            .cast(MONEY_TYPE)
            .alias("duplicate_amount"),
        )
    )
    outcome = (
        F.when(~F.col("has_price"), "no_price")
        .when(F.isnull("order_date"), "no_order")
        .when(is_reportable_sale(market.calendar_years), "reported")
        .when(is_sale(), "outside_calendar")
        .otherwise("not_sold")
    )
    line_outcomes = (
        join_lookup(
            deduplicated_lines, order_measures(market.cleaned(ORDERS)), "order_id"
        )
        .withColumn("outcome", outcome)
        .selectExpr(
            "stack(2, outcome, 1L, amount, 'duplicate', duplicates, duplicate_amount)"
            " AS (outcome, row_count, amount)"
        )
    )
    zero_counts = [(name, 0) for name in LINE_OUTCOMES]
    all_outcomes = from_records(spark, zero_counts, "outcome string, row_count bigint")
    return (
        union_all([line_outcomes, all_outcomes])
        .groupBy("outcome")
        .agg(F.sum("row_count").alias("row_count"), total("amount").alias("amount"))
    )


def payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders whose total payments do not exactly match item prices plus freight."""
    market = open_market(spark, folder)
    items = market.cleaned(ITEMS).filter("order_id IS NOT NULL")
    billed_totals = items.groupBy("order_id").agg(total(revenue()).alias("billed"))
    payments = payment_totals(market.cleaned(PAYMENTS)).withColumnRenamed(
        "payment_value", "paid"
    )
    billed, paid = F.col("billed"), F.col("paid")
    outcome = (
        F.when(paid.isNull(), "no_payment")
        .when(billed.isNull(), "no_lines")
        .when(paid > billed, "overpaid")
        .otherwise("underpaid")
    )
    return (
        billed_totals.join(payments, "order_id", "full")
        .filter(~billed.eqNullSafe(paid))
        .join(market.cleaned(ORDERS), "order_id", "left")
        .select(
            "order_id",
            "order_status",
            billed,
            paid,
            (F.zeroifnull(paid) - F.zeroifnull(billed))
            .cast(MONEY_TYPE)
            .alias("difference"),
            outcome.alias("outcome"),
        )
    )


def revenue_restatements(
    spark: SparkSession, folder: str, reported_on: date = EARLIER_LOAD_DATE
) -> DataFrame:
    """Report how late-arriving rows changed revenue for months closed as of ``reported_on``.

    ``reported_revenue + added - removed + repriced`` equals ``current_revenue``. A line whose
    purchase month changed counts as removed from one month and added to the other.
    """
    join_keys = ["order_id", "order_item_id", "order_month"]

    def get_closed_month_lines(market: Market, revenue_column: str) -> DataFrame:
        lines = market.sold_lines("order_id", "order_item_id", "order_date", "revenue")
        closed = lines.filter(F.col("order_date") < reported_on.replace(day=1))
        return closed.withColumn("order_date", month_start("order_date")).toDF(
            *join_keys, revenue_column
        )

    market = open_market(spark, folder)
    reported_revenue = F.col("was")
    current_revenue = F.col("now")
    return (
        get_closed_month_lines(RawMarket(source_as_of(market.raw, reported_on)), "was")
        .join(get_closed_month_lines(market, "now"), join_keys, "full")
        .groupBy("order_month")
        .agg(
            total(reported_revenue).alias("reported_revenue"),
            total(F.when(reported_revenue.isNull(), current_revenue)).alias("added"),
            total(F.when(current_revenue.isNull(), reported_revenue)).alias("removed"),
            total(current_revenue - reported_revenue).alias("repriced"),
            total(current_revenue).alias("current_revenue"),
        )
        .orderBy("order_month")
    )
