"""Top-down forecasting of daily orders by state.

Most states have too few daily orders to estimate their own trend or yearly and weekly seasonality.
These are fitted on the total across states, and the forecast is allocated by each state's share.
The full history is used, with exponentially decaying weights and a half-life of six months.
"""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.market import open_market
from tallyhouse.session import checkpoint

_WEEKS_PER_YEAR = 365.25 / 7
_HALF_LIFE_WEEKS = 26
_FOURIER_ORDER = 2
# Ridge penalty: shrinks trend and seasonality as if this many weeks had shown neither.
_REGULARISATION_WEEKS = 5


def forecast_state_orders(
    spark: SparkSession,
    folder: str,
    first_day: date = date(2019, 10, 1),
    days: int = 28,
) -> DataFrame:
    """Return forecast and actual orders per state from ``first_day``, trained on earlier days."""
    lines = open_market(spark, folder).sold_lines(
        "customer_state", "order_date", "order_id"
    )
    daily_orders = checkpoint(
        lines.filter("customer_state IS NOT NULL")
        .groupBy("customer_state", F.col("order_date").alias("day"))
        .agg(F.count_distinct("order_id").alias("orders"))
    )
    start = F.lit(first_day)
    end = F.lit(first_day + timedelta(days - 1))
    weeks_ago = F.floor((F.datediff(start, "day") - 1) / 7)
    weighted_orders = F.col("orders") * F.pow(0.5, weeks_ago / _HALF_LIFE_WEEKS)
    history = daily_orders.filter(F.col("day") < start)
    history = history.withColumns({"weeks_ago": weeks_ago, "weighed": weighted_orders})
    return (
        history.groupBy("customer_state")
        .agg(F.sum("weighed").alias("weighed"))
        .withColumn("day", F.explode(F.sequence(start, end)))
        .join(daily_orders, ["customer_state", "day"], "left")
        .select(
            "customer_state",
            F.col("day").alias("forecast_date"),
            F.zeroifnull("orders").alias("actual_orders"),
            (
                _forecast_weekly_orders(history, start, days)
                * _weekday_state_share(history)
            ).alias("forecast_orders"),
        )
    )


def _forecast_weekly_orders(history: DataFrame, start: Column, days: int) -> Column:
    """Forecast total orders in the week centred on ``day`` from linear trend and Fourier terms."""
    orders_by_week = dict(history.groupBy("weeks_ago").sum("orders").collect())
    weeks_ago = np.arange(max(orders_by_week, default=0) + 1)
    orders = np.array([orders_by_week.get(week, 0) for week in weeks_ago])
    design = _design_matrix(-weeks_ago)
    weights = 0.5 ** (weeks_ago / _HALF_LIFE_WEEKS)
    ridge_penalty = np.diag([0] + [_REGULARISATION_WEEKS] * (len(design) - 1))
    coefficients = np.linalg.solve(
        design * weights @ design.T + ridge_penalty, design * weights @ orders
    )
    forecast = coefficients @ _design_matrix((np.arange(days) + 4) / 7)
    return F.lit(forecast.clip(min=0).tolist())[F.datediff("day", start)]


def _design_matrix(weeks: np.ndarray) -> np.ndarray:
    angles = np.outer(
        np.arange(1, _FOURIER_ORDER + 1), 2 * np.pi * weeks / _WEEKS_PER_YEAR
    )
    return np.vstack([np.ones(len(weeks)), weeks, np.sin(angles), np.cos(angles)])


def _weekday_state_share(history: DataFrame) -> Column:
    """Return the share of weekly orders allocated to the row's weekday and state."""
    orders_by_weekday = dict(history.groupBy(F.weekday("day")).sum("weighed").collect())
    weighted_total = sum(orders_by_weekday.values()) or 1
    weekday_shares = F.lit(
        [orders_by_weekday.get(weekday, 0) / weighted_total for weekday in range(7)]
    )
    return weekday_shares[F.weekday("day")] * F.col("weighed") / weighted_total
