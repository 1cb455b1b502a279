"""A common interface to marketplace data for reports, with or without a loaded warehouse.

Every report takes a folder. If it holds a warehouse, the report reads the stored star schema. If
it holds raw Parquet tables, the same rows are derived on the fly.
"""

from abc import ABC, abstractmethod
from collections.abc import Collection, Sequence
from datetime import date
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import date_key_to_date, month_keys_between
from tallyhouse.model import dimensions, fact
from tallyhouse.model.cleaning import (
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
    CleaningRules,
    cleaned_products,
    with_english_category,
)
from tallyhouse.operators.joins import join_lookup
from tallyhouse.sources.raw import Source, parquet_source
from tallyhouse.sources.schemas import column_types
from tallyhouse.sources.warehouse import Warehouse

EXPORT_DATE = date(2020, 1, 1)
"""The default export date for raw tables."""


class _DimensionSpec(NamedTuple):
    """Customer, product or seller columns available to order lines, grouped by warehouse table."""

    name: str
    rules: CleaningRules
    in_dimension: tuple[str, ...]
    in_cleaned_table: tuple[str, ...] = ()


_DIMENSION_SPECS = (
    _DimensionSpec(
        "customer",
        CUSTOMERS,
        ("customer_id", "customer_city", "customer_state", "valid_from"),
        ("customer_unique_id", "customer_zip_code_prefix"),
    ),
    _DimensionSpec(
        "product", PRODUCTS, ("product_id", "category_name", "category_name_en")
    ),
    _DimensionSpec(
        "seller",
        SELLERS,
        ("seller_id", "seller_city", "seller_state"),
        ("seller_zip_code_prefix",),
    ),
)


def _dimensions_for_columns(columns: set[str]) -> list[_DimensionSpec]:
    return [
        spec
        for spec in _DIMENSION_SPECS
        if columns & {*spec.in_dimension, *spec.in_cleaned_table}
    ]


class Market(ABC):
    """Read access to raw tables, cleaned tables, dimensions and order lines."""

    calendar_years: Sequence[int] = dimensions.CALENDAR_YEARS

    @abstractmethod
    def raw(self, table: str) -> DataFrame:
        """Return a source table, uncleaned except that missing values are null."""

    @abstractmethod
    def cleaned(self, rules: CleaningRules) -> DataFrame:
        """Return the cleaned table defined by ``rules``."""

    @abstractmethod
    def geography(self) -> DataFrame:
        """Return the city, state and coordinates of each zip prefix."""

    @abstractmethod
    def customer_history(self) -> DataFrame:
        """Return the SCD Type 2 history of customer locations."""

    @abstractmethod
    def customer_exports(self) -> list[DataFrame]:
        """Return DataFrames with the account and person ids from all customer exports to date."""

    @abstractmethod
    def _lines(self, columns: set[str]) -> DataFrame:
        """Return all order lines, including at least the ``columns`` that come from a table."""

    def during(self, start_date: date | None, end_date: date | None) -> "Market":
        """Return a market covering a purchase date range. Pruning other lines is best effort."""
        return self

    def lines(self, *columns: str) -> DataFrame:
        """Select ``columns`` from all order lines, reading only the tables that supply them.

        Supports the fact columns, cleaned customer and seller columns, the product id and
        category names, ``order_date``, ``estimated_date``, ``revenue``, and the flags
        ``in_calendar`` and ``is_sold``.
        """
        derived = {
            "revenue": fact.revenue,
            "in_calendar": lambda: dimensions.in_calendar(
                "order_date", self.calendar_years
            ),
            "is_sold": lambda: fact.is_reportable_sale(self.calendar_years),
        }
        selected = [
            derived[name]().alias(name) if name in derived else name for name in columns
        ]
        return self._lines(set(columns)).select(*selected)

    def sold_lines(self, *columns: str) -> DataFrame:
        """Like ``lines``, but keep only lines that count as revenue: sales within the calendar."""
        return self.lines(*columns, "is_sold").filter("is_sold").drop("is_sold")


class RawMarket(Market):
    """A market derived on the fly from source tables, with nothing persisted."""

    def __init__(self, source: Source, export_date: date = EXPORT_DATE):
        self._source = source
        self._export_date = export_date

    def raw(self, table: str) -> DataFrame:
        return self._source(table)

    def cleaned(self, rules: CleaningRules) -> DataFrame:
        if rules is PRODUCTS:
            return cleaned_products(
                self.raw(rules.source), self.raw("raw_category_names")
            )
        return rules.clean(self.raw(rules.source))

    def geography(self) -> DataFrame:
        return dimensions.geography(self.raw("raw_geolocation"))

    def customer_history(self) -> DataFrame:
        archive, latest = self.customer_snapshots()
        return dimensions.build_customer_history(None, archive.unionByName(latest))

    def customer_exports(self) -> list[DataFrame]:
        return [self.raw("past_customers"), self.raw(CUSTOMERS.source)]

    def customer_snapshots(self) -> tuple[DataFrame, DataFrame]:
        """Return archived location snapshots before the export date, and that date's snapshot."""
        archive = self.raw("past_customers").filter(
            F.col("export_date") < self._export_date
        )
        latest = dimensions.customer_snapshot(
            self.cleaned(CUSTOMERS), self._export_date
        )
        return dimensions.export_snapshots(archive), latest

    def _lines(self, columns: set[str]) -> DataFrame:
        order_level_dfs = []
        if columns.intersection(fact.PAYMENT_COLUMNS):
            order_level_dfs.append(fact.payment_totals(self.cleaned(PAYMENTS)))
        if "review_score" in columns:
            order_level_dfs.append(fact.review_scores(self.cleaned(REVIEWS)))
        # Order lines do not expose product sizes, so skip median imputation.
        dimension_dfs = {
            spec.name: spec.rules.clean(self.raw(spec.rules.source))
            for spec in _dimensions_for_columns(columns)
        }
        if "category_name_en" in columns:
            dimension_dfs["product"] = with_english_category(
                dimension_dfs["product"], self.raw("raw_category_names")
            )
        orders = fact.order_measures(self.cleaned(ORDERS))
        # Spark can split a skewed join only if the hot key's rows come from several map tasks.
        items = ITEMS.clean(self.raw(ITEMS.source), spread=True)
        return fact.order_lines(orders, items, order_level_dfs, **dimension_dfs)


class StoredMarket(Market):
    """A market read from a loaded warehouse, with the fact table pruned to ``months`` if given."""

    def __init__(self, warehouse: Warehouse, months: Collection[int] | None = None):
        self._warehouse = warehouse
        self._months = months

    @cached_property
    def calendar_years(self) -> Sequence[int]:
        """The years in the stored date dimension, which may have been extended."""
        if dimensions.DIM_DATE.name not in self._warehouse:
            return dimensions.CALENDAR_YEARS
        dim_date = self._warehouse.read(dimensions.DIM_DATE.name)
        return [
            year
            for (year,) in dim_date.filter("month = 1 AND day = 1")
            .select("year")
            .collect()
        ]

    def raw(self, table: str) -> DataFrame:
        return self._warehouse.read(table).select(*column_types(table))

    def cleaned(self, rules: CleaningRules) -> DataFrame:
        return self._warehouse.read(rules.target)

    def geography(self) -> DataFrame:
        return self._warehouse.read(dimensions.DIM_GEOGRAPHY.name)

    def customer_history(self) -> DataFrame:
        return self._warehouse.read(dimensions.DIM_CUSTOMER.name)

    def customer_exports(self) -> list[DataFrame]:
        holders = self._warehouse.read(dimensions.ACCOUNT_HOLDERS.name)
        return [holders.replace("", None, "customer_unique_id")]

    def during(self, start_date: date | None, end_date: date | None) -> Market:
        return StoredMarket(self._warehouse, month_keys_between(start_date, end_date))

    def _lines(self, columns: set[str]) -> DataFrame:
        return self.resolved(
            self._warehouse.read(fact.FACT_ORDERS.name, self._months), columns
        )

    def resolved(self, lines: DataFrame, columns: set[str]) -> DataFrame:
        """Enrich stored ``lines`` with at least the ``columns`` that come from other tables."""
        for name, rules, in_dimension, in_cleaned_table in _dimensions_for_columns(
            columns
        ):
            surrogate_key = f"{name}_key"
            natural_key = f"{name}_id"
            dimension_df = self._warehouse.read(f"dim_{name}").select(
                surrogate_key, *in_dimension
            )
            if columns.intersection(in_cleaned_table):
                details = self.cleaned(rules).select(natural_key, *in_cleaned_table)
                dimension_df = dimension_df.join(details, natural_key, "left")
            lines = join_lookup(lines, dimension_df, surrogate_key)
        if "estimated_date" in columns:
            orders = fact.order_measures(self.cleaned(ORDERS))
            lines = join_lookup(
                lines, orders.select("order_id", "estimated_date"), "order_id"
            )
        return lines.withColumn("order_date", date_key_to_date(F.col("order_date_key")))


def open_market(spark: SparkSession, folder: str) -> Market:
    """Open the warehouse in ``folder`` if there is one, otherwise its raw Parquet tables."""
    warehouse = Warehouse(spark, folder)
    if warehouse.version:
        return StoredMarket(warehouse)
    return RawMarket(parquet_source(spark, folder))
