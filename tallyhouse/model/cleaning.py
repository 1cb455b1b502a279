"""Cleaning rules that parse raw text exports into typed tables with one row per natural key.

Every table goes through the same three steps: parse the values, deduplicate by key, and drop rows
whose required column is null. Deduplication runs before validation, so a valid duplicate never
replaces an invalid selected row.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName
from tallyhouse.functions.text import (
    as_amount,
    parse_double,
    as_time,
    as_whole_number,
    lower_case,
    trimmed,
    upper_case,
)
from tallyhouse.operators.dedupe import (
    KeepStrategy,
    deduplicate,
    deduplicate_with_bloom_filter,
)
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.ranking import exact_medians

ORDER_TIMESTAMP_COLUMNS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)
SIZE_COLUMNS = ("weight_g", "length_cm", "height_cm", "width_cm")
PRODUCT_COLUMNS = ("product_id", "category_name", "category_name_en", *SIZE_COLUMNS)


@dataclass(frozen=True)
class CleaningRules:
    """Cleaning rules for one table. ``columns`` builds the clean columns from the raw ones.

    A deduplicated row is dropped with ``drop_reason`` if its ``required`` column is null. The
    cleaning report counts missing values in the raw columns listed in ``watched``.
    """

    source: str
    target: str
    keys: tuple[str, ...]
    columns: Callable[[], list[ColumnOrName]]
    watched: tuple[str, ...]
    keep: KeepStrategy = "first"
    required: str | None = None
    drop_reason: str | None = None

    @cached_property
    def usable(self) -> Column:
        """The predicate that a deduplicated row must satisfy to be valid."""
        return F.isnotnull(self.required) if self.required else F.lit(True)

    @cached_property
    def _columns(self) -> list[ColumnOrName]:
        return self.columns()

    def typed(self, raw_df: DataFrame, *extra_columns: ColumnOrName) -> DataFrame:
        """Parse raw rows into typed columns, keeping ``row_no`` and any ``extra_columns``."""
        return raw_df.select("row_no", *self._columns, *extra_columns)

    def choose(self, typed_df: DataFrame) -> DataFrame:
        """Deduplicate by key regardless of validity, adding each key's row count as ``copies``."""
        return deduplicate(typed_df, self.keys, self.keep)

    def choose_in_place(self, typed_df: DataFrame) -> DataFrame:
        """Like ``choose``, for rows read from files. Only possible duplicates are shuffled."""
        return deduplicate_with_bloom_filter(typed_df, self.keys, self.keep)

    def finish(self, deduplicated_df: DataFrame) -> DataFrame:
        """Drop invalid rows and bookkeeping columns after deduplication."""
        valid_df = (
            deduplicated_df.filter(self.usable) if self.required else deduplicated_df
        )
        return valid_df.drop("row_no", "copies")

    def clean(self, raw_df: DataFrame, spread: bool = False) -> DataFrame:
        """Return the cleaned table. ``spread`` forces a shuffle of all rows by the full key."""
        # Later joins can reuse a shuffle on a single id, but not one on a composite key.
        dedupe_fn = (
            self.choose if spread or len(self.keys) == 1 else self.choose_in_place
        )
        return self.finish(dedupe_fn(self.typed(raw_df)))


CleanedTableProvider = Callable[[CleaningRules], DataFrame]
"""A callable that returns the cleaned table for the given rules."""


def _parse_column(
    parser: Callable[[str], Column], name: str, default: object = None
) -> Column:
    value = (
        parser(name) if default is None else F.coalesce(parser(name), F.lit(default))
    )
    return value.alias(name)


CUSTOMERS = CleaningRules(
    source="raw_customers",
    target="clean_customers",
    keys=("customer_id",),
    columns=lambda: [
        "customer_id",
        "customer_unique_id",
        _parse_column(trimmed, "customer_zip_code_prefix"),
        _parse_column(lower_case, "customer_city", default="unknown"),
        _parse_column(upper_case, "customer_state", default="UNKNOWN"),
    ],
    watched=("customer_city", "customer_state"),
)

SELLERS = CleaningRules(
    source="raw_sellers",
    target="clean_sellers",
    keys=("seller_id",),
    columns=lambda: [
        "seller_id",
        "seller_zip_code_prefix",
        _parse_column(lower_case, "seller_city", default="unknown"),
        _parse_column(upper_case, "seller_state", default="UNKNOWN"),
    ],
    watched=("seller_city", "seller_state"),
)

PRODUCTS = CleaningRules(
    source="raw_products",
    target="clean_products",
    keys=("product_id",),
    columns=lambda: [
        "product_id",
        F.coalesce("product_category_name", F.lit("unknown")).alias("category_name"),
        *(parse_double(f"product_{size}").alias(size) for size in SIZE_COLUMNS),
    ],
    watched=("product_category_name",),
)

ORDERS = CleaningRules(
    source="raw_orders",
    target="clean_orders",
    keys=("order_id",),
    columns=lambda: [
        "order_id",
        "customer_id",
        _parse_column(lower_case, "order_status"),
        *(_parse_column(as_time, name) for name in ORDER_TIMESTAMP_COLUMNS),
    ],
    watched=ORDER_TIMESTAMP_COLUMNS,
    required="order_purchase_timestamp",
    drop_reason="no_purchase_time",
)

ITEMS = CleaningRules(
    source="raw_order_items",
    target="clean_order_items",
    keys=("order_id", "order_item_id"),
    columns=lambda: [
        "order_id",
        _parse_column(F.col, "order_item_id", default="1"),
        "product_id",
        "seller_id",
        "shipping_limit_date",
        _parse_column(as_amount, "price"),
        _parse_column(as_amount, "freight_value", default=0),
    ],
    watched=("price", "freight_value"),
    required="price",
    drop_reason="no_price",
)

PAYMENTS = CleaningRules(
    source="raw_payments",
    target="clean_payments",
    keys=("order_id", "payment_sequential"),
    columns=lambda: [
        "order_id",
        "payment_sequential",
        _parse_column(lower_case, "payment_type", default="unknown"),
        _parse_column(as_whole_number, "payment_installments", default=1),
        _parse_column(as_amount, "payment_value", default=0),
    ],
    watched=("payment_value",),
)

REVIEWS = CleaningRules(
    source="raw_reviews",
    target="clean_reviews",
    keys=("order_id",),
    columns=lambda: [
        "order_id",
        "review_id",
        _parse_column(as_whole_number, "review_score"),
        "review_comment_title",
        "review_comment_message",
        "review_creation_date",
        "review_answer_timestamp",
    ],
    watched=("review_score",),
    keep="last",
    required="review_score",
    drop_reason="no_score",
)

ALL_RULES = (CUSTOMERS, PRODUCTS, SELLERS, ORDERS, ITEMS, PAYMENTS, REVIEWS)


def with_english_category(
    products: DataFrame, raw_category_names: DataFrame
) -> DataFrame:
    """Add ``category_name_en``, falling back to the untranslated category name.

    ``is_listed`` flags categories in the lookup table, and ``is_translated`` those with an English
    name. Only the first lookup row per category is used, so duplicates cannot fan out the join.
    """
    translations = raw_category_names.groupBy(
        F.col("product_category_name").alias("category_name")
    ).agg(
        F.min_by("product_category_name_english", "row_no").alias("english"),
        F.count("*").alias("listings"),
    )
    return join_lookup(products, translations, "category_name").select(
        *products.columns,
        F.coalesce("english", "category_name").alias("category_name_en"),
        F.isnotnull("listings").alias("is_listed"),
        F.isnotnull("english").alias("is_translated"),
    )


def fill_missing_sizes(
    products: DataFrame, fill_values: Mapping[str, float]
) -> DataFrame:
    """Replace null sizes. A size without a fill value stays null."""
    return products.fillna(dict(fill_values)) if fill_values else products


def cleaned_products(
    raw_products: DataFrame, raw_category_names: DataFrame
) -> DataFrame:
    """Clean products, impute missing sizes with exact medians, and add English categories."""
    products = PRODUCTS.clean(raw_products)
    imputed_df = fill_missing_sizes(products, exact_medians(products, SIZE_COLUMNS))
    return with_english_category(imputed_df, raw_category_names).select(
        *PRODUCT_COLUMNS
    )
