"""Revenue over time, by category, by product and by region."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions import alias_columns
from tallyhouse.functions.dates import month_name, month_start
from tallyhouse.functions.measures import MONEY_TYPE, rounded_mean, total
from tallyhouse.market import open_market
from tallyhouse.model.fact import is_sale
from tallyhouse.operators.ranking import range_partition, with_running_sums, top_n
from tallyhouse.session import checkpoint


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue from sold lines by purchase month, in chronological order."""
    lines = open_market(spark, folder).sold_lines("order_date", "revenue")
    return (
        lines.groupBy(month_start("order_date").alias("first_day"))
        .agg(total("revenue").alias("revenue"))
        .select(
            F.year("first_day").alias("year"),
            F.month("first_day").alias("month"),
            month_name("first_day").alias("month_name"),
            "revenue",
        )
        .orderBy("year", "month")
    )


def top_categories_by_revenue(
    spark: SparkSession, folder: str, count: int = 10
) -> DataFrame:
    """Return the top categories by sales revenue, with line counts. No date filter is applied."""
    lines = open_market(spark, folder).lines(
        "order_status", "category_name_en", "revenue"
    )
    categories = (
        lines.filter(is_sale() & F.isnotnull("category_name_en"))
        .groupBy(F.col("category_name_en").alias("category"))
        .agg(total("revenue").alias("revenue"), F.count("*").alias("line_items"))
    )
    return top_n(categories, [F.desc("revenue"), "category"], count)


def payment_mix_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Break down categories by each order's first payment type. ``orders`` counts order lines."""
    lines = open_market(spark, folder).lines(
        "category_name_en", "payment_type", "installments"
    )
    return (
        lines.filter("category_name_en IS NOT NULL AND payment_type IS NOT NULL")
        .groupBy(F.col("category_name_en").alias("category"), "payment_type")
        .agg(
            F.count("*").alias("orders"),
            rounded_mean("installments", 1).alias("avg_installments"),
        )
        .orderBy("category", F.desc("orders"), "payment_type")
    )


def daily_revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily revenue by state, with rolling, year-to-date and prior-year figures.

    All states share one gap-free date spine. The prior-year lag is 364 days to align weekdays.
    Windows run over one row per day, so partition size is bounded by the calendar.
    """
    daily_keys = ["customer_state", "order_date"]
    lines = open_market(spark, folder).sold_lines(*daily_keys, "revenue")
    lines_with_state = lines.filter("customer_state IS NOT NULL")
    daily = checkpoint(
        lines_with_state.groupBy(*daily_keys).agg(total("revenue").alias("revenue"))
    )
    date_spine = daily.select(
        F.sequence(F.min("order_date"), F.max("order_date"))
    ).scalar()
    series = (
        daily.select("customer_state")
        .distinct()
        .withColumn("days", date_spine)
        .select("customer_state", F.explode("days").alias("order_date"))
        .join(daily, daily_keys, "left")
        .withColumn("revenue", F.zeroifnull("revenue"))
    )
    state_window = Window.partitionBy("customer_state").orderBy("order_date")
    windows = {
        "revenue_7d": state_window.rowsBetween(-6, 0),
        "revenue_28d": state_window.rowsBetween(-27, 0),
        "revenue_ytd": state_window.partitionBy("customer_state", F.year("order_date")),
    }
    return series.select(
        "*",
        *(
            F.sum("revenue").over(window).cast(MONEY_TYPE).alias(name)
            for name, window in windows.items()
        ),
        F.lag("revenue", 364).over(state_window).alias("revenue_prior_year"),
    )


def product_revenue_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank sold products by revenue, overall and within each category.

    ``cumulative_share`` measures sales concentration: the fraction of total revenue from the
    product and all higher-ranked products.
    """
    lines = open_market(spark, folder).sold_lines(
        "product_id", "category_name_en", "revenue"
    )
    products = (
        lines.filter("product_id IS NOT NULL")
        .groupBy("product_id", F.col("category_name_en").alias("category"))
        .agg(F.count("*").alias("line_items"), total("revenue").alias("revenue"))
    )
    order_by = [F.desc("revenue"), "product_id"]
    partitioned = range_partition(products, order_by)
    ranked = with_running_sums(
        partitioned, order_by, overall_rank=F.lit(1), revenue_so_far="revenue"
    )
    total_revenue = partitioned.select(F.sum("revenue").cast("double")).scalar()
    return with_running_sums(
        ranked, order_by, ["category"], category_rank=F.lit(1)
    ).select(
        *products.columns,
        "overall_rank",
        "category_rank",
        F.try_divide("revenue_so_far", total_revenue).alias("cumulative_share"),
    )


def revenue_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Compute dashboard KPIs for all combinations of month, state and category.

    ``grain`` encodes the grouping columns, e.g. 'm-c'. An order has one month and one state, so
    order counts are additive over both; only category needs a separate aggregation. Lines therefore
    need two grouping sets instead of eight, and the cube is rolled up from that small result.
    """
    month = "order_month"
    state = "customer_state"
    category = "category_name_en"
    lines = open_market(spark, folder).sold_lines(
        "order_id",
        "order_date",
        state,
        category,
        "revenue",
        "delivery_days",
        "review_score",
    )
    additive_measures = {
        "revenue": F.sum("revenue"),
        "line_items": F.count("*"),
        "days": F.sum("delivery_days"),
        "deliveries": F.count("delivery_days"),
        "scores": F.sum("review_score"),
        "reviews": F.count("review_score"),
    }
    sums = [F.sum(name).alias(name) for name in additive_measures]
    order_keys = ["order_id", month, state]
    preaggregated = (
        lines.withColumn(month, month_start("order_date"))
        .groupingSets([order_keys, [*order_keys, category]], *order_keys, category)
        .agg(
            _grouping_indicator(category, "c").alias("category_grain"),
            *alias_columns(additive_measures),
        )
        .groupBy(month, state, category, "category_grain")
        .agg(*sums, F.count("*").alias("orders"))
    )
    base_keys = [category, "category_grain"]
    grouping_sets = [
        base_keys,
        [month, *base_keys],
        [state, *base_keys],
        [month, state, *base_keys],
    ]
    grain = F.concat(
        _grouping_indicator(month, "m"),
        _grouping_indicator(state, "s"),
        "category_grain",
    )
    return (
        preaggregated.groupingSets(grouping_sets, *grouping_sets[-1])
        .agg(*sums, F.sum("orders").alias("orders"), grain.alias("grain"))
        .select(
            "grain",
            month,
            state,
            category,
            F.col("revenue").cast(MONEY_TYPE),
            "line_items",
            "orders",
            F.try_divide("days", "deliveries").alias("avg_delivery_days"),
            F.try_divide("scores", "reviews").alias("avg_review_score"),
        )
    )


def _grouping_indicator(column: str, letter: str) -> Column:
    return F.when(F.grouping(column) == 0, letter).otherwise("-")
