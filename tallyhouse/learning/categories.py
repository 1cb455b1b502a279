"""Naive Bayes prediction of a product's category from its weight and dimensions.

Training is a single aggregation. Unlike MLlib's classifier, this one skips missing features instead
of requiring imputation. Each feature is modelled with a Student's t distribution fitted from its
quartiles, so outliers have little influence and do not need to be filtered out.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import alias_columns
from tallyhouse.functions.dates import timestamp_ntz_literal
from tallyhouse.functions.measures import signed_log
from tallyhouse.market import open_market
from tallyhouse.model.cleaning import PRODUCTS, SIZE_COLUMNS
from tallyhouse.operators.joins import join_lookup
from tallyhouse.session import checkpoint, written

_DEGREES_OF_FREEDOM = 6
_IQR_PER_STDDEV = 1.349
# Prior on each category's log-size variance, weighted by a pseudo-count of products.
_PRIOR_PRODUCTS = 3
_PRIOR_VARIANCE = 0.05
_CATEGORIES_PER_PAGE = 1000


def infer_missing_category(
    spark: SparkSession, folder: str, listed_before: date = date(2019, 1, 1)
) -> DataFrame:
    """Predict a category for products that have none or landed on or after ``listed_before``.

    The model is trained on categorised products that landed before ``listed_before``. It is stored
    as a table with one page of categories per row, so it can hold every category, however rare.
    """
    raw = (
        open_market(spark, folder).raw(PRODUCTS.source).filter("product_id IS NOT NULL")
    )
    category = F.col("product_category_name")
    is_example = category.isNotNull() & (
        F.col("landed_at") < timestamp_ntz_literal(listed_before)
    )
    typed = PRODUCTS.typed(
        raw, category.alias("listed_category"), is_example.alias("is_example")
    )
    log_sizes = {size_col: signed_log(F.col(size_col)) for size_col in SIZE_COLUMNS}
    products = checkpoint(PRODUCTS.choose(typed).withColumns(log_sizes))

    category_stats = written(_fit_category_stats(products.filter("is_example")))
    n_pages = category_stats.count() // _CATEGORIES_PER_PAGE + 1
    page = F.pmod(F.hash("listed_category"), F.lit(n_pages)).alias("page")
    pages = category_stats.groupBy(page).agg(
        F.collect_list(F.struct("*")).alias("model")
    )
    page_ids = F.explode(F.sequence(F.lit(0), F.lit(n_pages - 1)))
    product_pages = join_lookup(
        products.filter("NOT is_example").withColumn("page", page_ids), pages, "page"
    )
    best_category = F.min(F.array_min(F.transform("model", _category_cost)))["name"]
    return product_pages.groupBy("product_id", "listed_category").agg(
        best_category.alias("predicted_category")
    )


def _fit_category_stats(training_df: DataFrame) -> DataFrame:
    """Compute each category's prior cost and the median and variance of each size feature."""
    agg_exprs = [(-2 * F.ln(F.count("*"))).alias("rarity")]
    for size_col in SIZE_COLUMNS:
        quartiles = F.percentile_approx(size_col, [0.25, 0.5, 0.75])
        n_observed = F.count(size_col)
        stddev = F.zeroifnull(quartiles[2] - quartiles[0]) / _IQR_PER_STDDEV
        sum_squares = n_observed * stddev**2 + _PRIOR_PRODUCTS * _PRIOR_VARIANCE
        variance = sum_squares / (n_observed + _PRIOR_PRODUCTS)
        params = {
            "centre": F.zeroifnull(quartiles[1]),
            "variance": variance,
            "width": F.ln(variance),
        }
        agg_exprs.append(F.struct(*alias_columns(params)).alias(size_col))
    return training_df.groupBy("listed_category").agg(*agg_exprs)


def _category_cost(category: Column) -> Column:
    """Return a (cost, name) struct, where cost is -2 times the unnormalised log posterior."""
    cost = category["rarity"]
    for size_col in SIZE_COLUMNS:
        params = category[size_col]
        z_squared = (F.col(size_col) - params["centre"]) ** 2 / params["variance"]
        residual_cost = (_DEGREES_OF_FREEDOM + 1) * F.log1p(
            z_squared / _DEGREES_OF_FREEDOM
        )
        cost += F.zeroifnull(residual_cost + params["width"])
    return F.struct(cost, category["listed_category"].alias("name"))
