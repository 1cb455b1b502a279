"""Within-row and cross-table consistency checks on cleaned, well-formed data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.text import lower_case, upper_case
from tallyhouse.market import open_market
from tallyhouse.model.cleaning import (
    CUSTOMERS,
    ITEMS,
    ORDER_TIMESTAMP_COLUMNS,
    ORDERS,
    PRODUCTS,
    with_english_category,
)
from tallyhouse.operators.joins import join_lookup

_PURCHASE, _APPROVED, _CARRIER, _DELIVERED, _ESTIMATE = ORDER_TIMESTAMP_COLUMNS

# Maps each rule to its (later, earlier) timestamp columns. The first must not precede the second.
_SEQUENCE_RULES = {
    "approved_before_purchase": (_APPROVED, _PURCHASE),
    "carrier_before_approved": (_CARRIER, _APPROVED),
    "delivered_before_carrier": (_DELIVERED, _CARRIER),
    "delivered_before_purchase": (_DELIVERED, _PURCHASE),
    "estimate_before_purchase": (_ESTIMATE, _PURCHASE),
}


def order_timeline_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per order and violated rule, with the seconds between out-of-order timestamps."""

    def build_check(rule: str, is_violated: Column, gap: Column) -> Column:
        gap_seconds = gap.cast("bigint").alias("gap_seconds")
        return F.struct(
            F.lit(rule).alias("rule"), is_violated.alias("is_broken"), gap_seconds
        )

    checks = [
        build_check(rule, F.col(later) < F.col(earlier), F.col(earlier) - F.col(later))
        for rule, (later, earlier) in _SEQUENCE_RULES.items()
    ]
    is_missing_delivery_time = (F.col("order_status") == "delivered") & F.isnull(
        _DELIVERED
    )
    checks.append(
        build_check("delivered_without_time", is_missing_delivery_time, F.lit(None))
    )
    orders_df = (
        open_market(spark, folder).cleaned(ORDERS).filter("order_id IS NOT NULL")
    )
    results_df = orders_df.select("order_id", F.inline(F.array(*checks)))
    return results_df.filter("is_broken").drop("is_broken")


def customer_address_check(
    spark: SparkSession, folder: str, max_typos: int = 2
) -> DataFrame:
    """Compare each customer's city and state with those of their zip prefix.

    A city within a Levenshtein distance of ``max_typos`` counts as misspelled, not as another city.
    'fillable' marks customers whose unknown city or state can be imputed from the zip prefix.
    """
    market = open_market(spark, folder)
    customers_df = market.cleaned(CUSTOMERS).filter("customer_id IS NOT NULL")
    geography_df = market.geography().select(
        F.col("zip_code_prefix").alias("customer_zip_code_prefix"),
        lower_case("city").alias("geo_city"),
        upper_case("state").alias("geo_state"),
    )
    city = F.col("customer_city")
    state = F.col("customer_state")
    edit_distance = F.when(city == F.col("geo_city"), 0).otherwise(
        F.levenshtein(city, "geo_city")
    )
    match_status = (
        F.when(F.isnull("geo_city") | F.isnull("geo_state"), "no_geography")
        .when((city == "unknown") | (state == "UNKNOWN"), "fillable")
        .when(state != F.col("geo_state"), "other_state")
        .when(F.col("edits") == 0, "match")
        .when(F.col("edits") <= max_typos, "misspelled")
        .otherwise("other_city")
    )
    return (
        join_lookup(customers_df, geography_df, "customer_zip_code_prefix")
        .withColumn("edits", F.when(city != "unknown", edit_distance))
        .select(
            "customer_id",
            "geo_city",
            "geo_state",
            "edits",
            match_status.alias("verdict"),
        )
    )


def untranslated_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Return categories without an English name, with counts of affected products and order lines."""
    market = open_market(spark, folder)
    products_df = PRODUCTS.clean(market.raw(PRODUCTS.source))
    line_counts_df = market.cleaned(ITEMS).groupBy("product_id").count()
    return (
        with_english_category(products_df, market.raw("raw_category_names"))
        .filter("NOT is_translated")
        .join(line_counts_df, "product_id", "left")
        .groupBy("category_name")
        .agg(
            F.count("*").alias("products"),
            F.zeroifnull(F.sum("count")).alias("line_items"),
            F.bool_or("is_listed").alias("listed"),
        )
    )
