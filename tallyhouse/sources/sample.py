"""Synthetic exports of any size, for trying the pipeline without real data and for cluster sizing.

Every value is derived from a hash of the seed and its entity ID. This keeps the tables consistent
with each other without joins, and makes task retries deterministic.

The data includes issues that exercise cleaning: duplicates, whitespace padding, mixed case, and
missing or unparseable values. None of them fail the quality gate.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName
from tallyhouse.functions.dates import timestamp_ntz_literal
from tallyhouse.functions.measures import MONEY_TYPE
from tallyhouse.session import run_in_parallel
from tallyhouse.sources.exports import write_export
from tallyhouse.sources.schemas import EXPORT_COLUMNS

# Fictional cities mapped to states, and local category names mapped to English translations.
_STATE_BY_CITY = {
    "port alder": "AV",
    "alder falls": "AV",
    "brindle": "BQ",
    "cairn bay": "CX",
    "dunmere": "DM",
}
_CATEGORIES = {
    "zelte": "camping_gear",
    "brettspiele": "board_games",
    "messer": "kitchen_knives",
    "lampen": "lamps",
    "saatgut": "garden_seeds",
}
_PAYMENT_TYPES = ("credit_card", " Credit_Card", "bank_slip", "gift_card", "debit_card")
_START_DATE = date(2018, 1, 1)
_TRADING_DAYS = 700
_ZIP_PREFIXES = 100
_MAX_ORDER_LINES = 3


def write_sample_exports(
    spark: SparkSession, folder: str, num_orders: int, seed: int = 0
) -> None:
    """Write the nine CSV exports for a synthetic marketplace with ``num_orders`` orders."""
    tables = _MarketplaceGenerator(spark, num_orders, seed).tables()

    def write(table: str) -> None:
        write_export(tables[table], f"{folder}/{table}.csv", table)

    run_in_parallel(spark, write, tables)


@dataclass(frozen=True)
class _MarketplaceGenerator:
    """Sample data generator. Table methods return a unique ``id``, then columns in header order."""

    spark: SparkSession
    orders: int
    seed: int

    def tables(self) -> dict[str, DataFrame]:
        """Return the nine exports as string columns plus ``row_no``, with 2% of rows duplicated."""
        base_tables = {
            "raw_customers": self._customers(),
            "raw_geolocation": self._positions(),
            "raw_products": self._products(),
            "raw_sellers": self._all("seller").select(
                "id", _format_id("seller"), *self._address()
            ),
            "raw_category_names": self._category_names(),
            "raw_orders": self._orders(),
            "raw_reviews": self._reviews(),
            "raw_order_items": self._items(),
            "raw_payments": self._payments(),
        }
        start = F.col("id") * 2
        row_numbers = F.explode(
            F.sequence(start, start + self._chance("repeat", 2).cast("int"))
        )
        return {
            table: df.toDF("id", *EXPORT_COLUMNS[table]).select(
                row_numbers.alias("row_no"),
                *(F.col(name).cast("string") for name in EXPORT_COLUMNS[table]),
            )
            for table, df in base_tables.items()
        }

    def _customers(self) -> DataFrame:
        person_id = _format_id("person", self._draw("person", self._count("customer")))
        return self._all("customer").select(
            "id", _format_id("customer"), person_id, *self._address()
        )

    def _positions(self) -> DataFrame:
        zip_prefix, city, state = self._address()
        jitter = self._draw("scatter", 1000) / 10_000
        lat, lng = (
            zip_prefix.cast("int") % len(_STATE_BY_CITY) * step + jitter
            for step in (2, 3)
        )
        return self._all("position").select("id", zip_prefix, lat, lng, city, state)

    def _products(self) -> DataFrame:
        category_idx = self._draw("category", len(_CATEGORIES))
        return self._all("product").select(
            "id",
            _format_id("product"),
            F.when(
                self._chance("categorised", 97), F.lit(list(_CATEGORIES))[category_idx]
            ),
            *(
                self._draw(attribute, 50) + 1
                for attribute in ("name", "description", "photos")
            ),
            F.when(
                self._chance("weighed", 98),
                (category_idx + 1) * (self._draw("weight", 200) + 400),
            ),
            *(
                (category_idx + 1) * (self._draw(dim, 6) + 5)
                for dim in ("length", "height", "width")
            ),
        )

    def _category_names(self) -> DataFrame:
        columns = (
            F.lit(list(names))[F.col("id")]
            for names in (_CATEGORIES, _CATEGORIES.values())
        )
        return self.spark.range(len(_CATEGORIES), numPartitions=1).select(
            "id", *columns
        )

    def _orders(self) -> DataFrame:
        undelivered_status = self._pick("status", ("shipped", "Canceled "))
        return self._timelines().select(
            "id",
            _format_id("order"),
            self._one("customer"),
            F.when(F.isnotnull("delivered"), "delivered").otherwise(undelivered_status),
            "purchased",
            _add_days("purchased", F.lit(1)),
            _add_days("purchased", self._draw("handover", 4) + 1),
            "delivered",
            _add_days("purchased", self._draw("promise", 10) + 18),
        )

    def _reviews(self) -> DataFrame:
        score = self._pick("score", (1, 2, 3, 4, 4, 5, 5, 5))
        complaint = self._pick(
            "complaint", ('Late, and "express" too', "Broken lid,\nno reply")
        )
        reviewed = self._timelines().filter(
            F.isnotnull("delivered") & self._chance("reviewed", 80)
        )
        return reviewed.select(
            "id",
            _format_id("review"),
            _format_id("order"),
            score,
            F.lit(None),
            F.when(score <= 2, complaint),
            F.to_date("delivered"),
            _add_days("delivered", F.lit(1)),
        )

    def _items(self) -> DataFrame:
        line_no = F.col("line")
        line_id = F.col("id") * _MAX_ORDER_LINES + F.col("line")
        lines = self._timelines().withColumn(
            "line", F.explode(F.sequence(F.lit(1), "lines"))
        )
        price, freight = (amount.cast("string") for amount in self._amounts(line_no))
        return lines.select(
            line_id,
            _format_id("order"),
            line_no,
            self._one("product", line_id),
            self._one("seller", line_id),
            _add_days("purchased", F.lit(3)),
            F.when(self._chance("priced", 99), price).otherwise("on request"),
            freight,
        )

    def _payments(self) -> DataFrame:
        order_total = sum(
            F.when(
                F.col("lines") >= line_no, sum(self._amounts(F.lit(line_no)))
            ).otherwise(0)
            for line_no in range(1, _MAX_ORDER_LINES + 1)
        )
        terms = (self._pick("type", _PAYMENT_TYPES), self._draw("installments", 6) + 1)
        return self._timelines().select(
            "id", _format_id("order"), F.lit(1), *terms, order_total
        )

    def _timelines(self) -> DataFrame:
        """Return each order's number of ``lines`` and its ``purchased`` and ``delivered`` times."""
        offset_seconds = self._draw("purchase", _TRADING_DAYS * 86_400)
        purchased_at = F.timestamp_add(
            "second", offset_seconds, timestamp_ntz_literal(_START_DATE)
        )
        delivered_at = _add_days(purchased_at, self._draw("transit", 20) + 5)
        return self._all("order").select(
            "id",
            (self._draw("lines", _MAX_ORDER_LINES) + 1).alias("lines"),
            purchased_at.alias("purchased"),
            F.when(self._chance("delivered", 85), delivered_at).alias("delivered"),
        )

    def _address(self) -> list[Column]:
        zip_prefix = self._draw("zip", _ZIP_PREFIXES)
        city_idx = zip_prefix % len(_STATE_BY_CITY)
        city = F.when(
            self._chance("city", 98), F.initcap(F.lit(list(_STATE_BY_CITY))[city_idx])
        )
        return [
            F.format_string("%05d", zip_prefix),
            city,
            F.lit(list(_STATE_BY_CITY.values()))[city_idx],
        ]

    def _amounts(self, line_no: Column) -> list[Column]:
        """Return the price and freight for an order line."""
        line_id = F.col("id") * _MAX_ORDER_LINES + line_no
        cents = (
            self._draw("price", 30_000, line_id),
            self._draw("freight", 3000, line_id),
        )
        return [(amount / 100 + 1).cast(MONEY_TYPE) for amount in cents]

    def _count(self, entity: str) -> int:
        orders_per_entity = {
            "order": 1,
            "customer": 2,
            "position": 2,
            "product": 8,
            "seller": 20,
        }
        return self.orders // orders_per_entity[entity] or 1

    def _all(self, entity: str) -> DataFrame:
        return self.spark.range(self._count(entity))

    def _one(self, entity: str, hash_key: ColumnOrName = "id") -> Column:
        return _format_id(entity, self._draw(entity, self._count(entity), hash_key))

    def _pick(self, salt: str, choices: Sequence) -> Column:
        return F.lit(list(choices))[self._draw(salt, len(choices))]

    def _chance(self, salt: str, percent: int) -> Column:
        return self._draw(salt, 100) < percent

    def _draw(
        self, salt: str, upper_bound: int, hash_key: ColumnOrName = "id"
    ) -> Column:
        return F.pmod(F.xxhash64(F.lit(self.seed), F.lit(salt), hash_key), upper_bound)


def _format_id(entity: str, numeric_id: ColumnOrName = "id") -> Column:
    return F.concat_ws("-", F.lit(entity), numeric_id)


def _add_days(timestamp: ColumnOrName, days: Column) -> Column:
    return F.timestamp_add("day", days, timestamp)
