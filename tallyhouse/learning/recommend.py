"""Product recommendations based on each customer's category affinity.

The next purchase is modelled in two steps: choose a category, using the customer's history smoothed
with global popularity, then choose a product by its popularity within that category.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.learning import SCORING_START_DATE
from tallyhouse.market import open_market
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.ranking import range_partition, with_running_sums
from tallyhouse.session import written

# The global popularity prior counts as this many of the customer's own purchases.
POPULARITY_WEIGHT = 5
# Sentinel key for the global product ranking. No real category has an empty name.
_ALL_PRODUCTS = ""


def recommend(purchases: DataFrame, count: int) -> DataFrame:
    """Recommend the top ``count`` unpurchased products from (customer, product, category) rows.

    The result is exact without cross joining customers and products. Within a category, scores
    follow popularity, so a customer who bought n of its products only needs its top ``count + n``
    as candidates. The same bound applies to the global ranking, which covers categories the
    customer has never bought from. The ``shelf`` column identifies the ranking.
    """
    history = written(
        purchases.toDF("customer_id", "product_id", "category").dropna().distinct()
    )
    max_rank = F.col("owned") + count
    # All of a ranking's customers join its small top tier, so salt the join to avoid skew.
    n_partitions = int(purchases.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_salts = F.greatest(F.floor(n_partitions / F.pow(4, "tier")), F.lit(1))
    customer_tiers = (
        history.withColumn(
            "shelf", F.explode(F.array("category", F.lit(_ALL_PRODUCTS)))
        )
        .groupBy("customer_id", "shelf")
        .agg(F.count("*").alias("owned"))
        .withColumn("tier", F.explode(F.sequence(F.lit(0), _rank_tier(max_rank))))
        .withColumn("salt", F.pmod(F.hash("customer_id"), n_salts))
    )
    rankings = _rank_products_by_popularity(history).withColumn(
        "salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    category_weight = F.when(F.col("shelf") == _ALL_PRODUCTS, 0).otherwise(
        F.col("owned")
    )
    score = category_weight * F.col("category_share") + POPULARITY_WEIGHT * F.col(
        "share"
    )
    key_cols = ["customer_id", "product_id"]
    rank_window = Window.partitionBy("customer_id").orderBy(
        F.desc("score"), "product_id"
    )
    return (
        join_lookup(customer_tiers, rankings, ["shelf", "tier", "salt"], "inner")
        .filter(F.col("place") <= max_rank)
        .groupBy(*key_cols)
        .agg(F.max(score).alias("score"))
        .join(history, key_cols, "anti")
        .select(
            "customer_id",
            F.row_number().over(rank_window).alias("rank_no"),
            "product_id",
        )
        .filter(F.col("rank_no") <= count)
    )


def recommend_products(
    spark: SparkSession,
    folder: str,
    count: int = 10,
    history_ends: date = SCORING_START_DATE,
) -> DataFrame:
    """Recommend unpurchased products to each customer with a purchase before ``history_ends``."""
    columns = ("customer_id", "product_id", "category_name")
    lines = (
        open_market(spark, folder)
        .during(None, history_ends)
        .sold_lines("order_date", *columns)
    )
    return recommend(
        lines.filter(F.col("order_date") < history_ends).select(*columns), count
    )


def _rank_products_by_popularity(history: DataFrame) -> DataFrame:
    """Rank products by buyer count, with one row for the category rank and one for the global."""
    product_counts = history.groupBy("product_id", "category").agg(
        F.count("*").alias("buyers")
    )
    category_counts = history.groupBy("category").agg(
        F.count("*").alias("category_buyers")
    )
    order_by = [F.desc("buyers"), "product_id"]
    globally_ranked = with_running_sums(
        range_partition(product_counts, order_by), order_by, overall_place=F.lit(1)
    )
    ranked = with_running_sums(
        globally_ranked, order_by, ["category"], category_place=F.lit(1)
    )
    rank_map = F.create_map(
        "category", "category_place", F.lit(_ALL_PRODUCTS), "overall_place"
    )
    rankings = join_lookup(ranked, category_counts, "category").select(
        "product_id",
        F.try_divide("buyers", "category_buyers").alias("category_share"),
        F.try_divide("buyers", F.lit(history.count())).alias("share"),
        F.explode(rank_map).alias("shelf", "place"),
    )
    return written(rankings.withColumn("tier", _rank_tier(F.col("place"))))


def _rank_tier(rank: Column) -> Column:
    """Bucket ranks by powers of two: 1-15 is tier 0, 16-31 tier 1, 32-63 tier 2, and so on."""
    return F.greatest(F.length(F.bin(rank)) - 4, F.lit(0))
