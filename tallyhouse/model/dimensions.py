"""The five dimensions of the star schema."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName
from tallyhouse.functions.dates import date_key, month_name
from tallyhouse.functions.measures import most_frequent
from tallyhouse.functions.text import parse_number
from tallyhouse.model.cleaning import CUSTOMERS, PRODUCT_COLUMNS
from tallyhouse.operators.dedupe import deduplicate
from tallyhouse.operators.history import merge_scd2_snapshots
from tallyhouse.sources.tables import Table

DIM_DATE = Table("dim_date", ("date_key",))
DIM_GEOGRAPHY = Table("dim_geography", ("zip_code_prefix",), "geo_key")
DIM_PRODUCT = Table("dim_product", ("product_id",), "product_key")
DIM_SELLER = Table("dim_seller", ("seller_id",), "seller_key")
DIM_CUSTOMER = Table(
    "dim_customer",
    ("customer_id", "valid_from"),
    "customer_key",
    partition_by="is_current",
)
ACCOUNT_HOLDERS = Table("account_holders", ("customer_id", "customer_unique_id"))
"""All account-to-person mappings from any export; an empty string marks a missing person id."""

CALENDAR_YEARS = range(2016, 2021)
"""The years initially covered by every warehouse's date dimension."""

TRACKED_CUSTOMER_COLUMNS = ("customer_city", "customer_state")

_SATURDAY = 5


def in_calendar(
    date_col: ColumnOrName, years: Iterable[int] = CALENDAR_YEARS
) -> Column:
    """Return whether a date or timestamp falls in one of the calendar's ``years``."""
    return F.year(date_col).isin(*years)


def calendar_days(years: DataFrame) -> DataFrame:
    """Build one date dimension row for every day of each ``year``."""
    dates = years.selectExpr(
        "explode(sequence(make_date(year, 1, 1), make_date(year, 12, 31))) AS full_date"
    )
    date_col = F.col("full_date")
    return dates.select(
        date_key(date_col).alias("date_key"),
        date_col,
        F.dayofmonth(date_col).alias("day"),
        F.month(date_col).alias("month"),
        month_name(date_col).alias("month_name"),
        F.quarter(date_col).alias("quarter"),
        F.year(date_col).alias("year"),
        F.date_format(date_col, "EEEE").alias("day_of_week"),
        (F.weekday(date_col) >= _SATURDAY).alias("is_weekend"),
    )


def geography(raw_geolocation: DataFrame) -> DataFrame:
    """Return the most frequent city and state and the mean coordinates of each raw zip prefix.

    Each spelling is counted as a separate group, so no task holds all of a prefix's spellings.
    Coordinates are summed as decimals to keep the means deterministic across loads.
    """
    prefix, axes = "zip_code_prefix", ("lat", "lng")
    locations = raw_geolocation.filter(
        "geolocation_zip_code_prefix IS NOT NULL"
    ).select(
        *(
            F.col(f"geolocation_{name}").alias(name)
            for name in (prefix, "city", "state")
        ),
        *(
            parse_number(f"geolocation_{axis}", "decimal(28, 18)").alias(axis)
            for axis in axes
        ),
    )
    grouping_sets = [[prefix, "city"], [prefix, "state"]]
    subtotals = locations.groupingSets(grouping_sets, prefix, "city", "state").agg(
        F.count("*").alias("seen"),
        *(F.sum(axis).alias(axis) for axis in axes),
        *(F.count(axis).alias(f"{axis}_count") for axis in axes),
    )
    # Each location is counted once per grouping set; the double counting cancels out in the means.
    means = [
        F.try_divide(F.sum(axis).cast("double"), F.sum(f"{axis}_count")).alias(axis)
        for axis in axes
    ]
    return subtotals.groupBy(prefix).agg(
        most_frequent("city", "seen").alias("city"),
        most_frequent("state", "seen").alias("state"),
        *means,
    )


def product_members(products: DataFrame) -> DataFrame:
    """Select dimension rows from cleaned products, excluding null ids."""
    return products.filter("product_id IS NOT NULL").select(*PRODUCT_COLUMNS)


def seller_members(sellers: DataFrame) -> DataFrame:
    """Select dimension rows from cleaned sellers, excluding null ids."""
    return sellers.filter("seller_id IS NOT NULL").select(
        "seller_id", "seller_city", "seller_state"
    )


def account_holders(raw_customers: DataFrame) -> DataFrame:
    """Return an export's distinct account-person pairs, including those from duplicate keys."""
    pairs = raw_customers.filter("customer_id IS NOT NULL").select(
        *ACCOUNT_HOLDERS.keys
    )
    return pairs.fillna("").distinct()


def customer_snapshot(customers: DataFrame, snapshot_date: date) -> DataFrame:
    """Build a location snapshot of cleaned customers, valid from ``snapshot_date``."""
    return _as_snapshots(customers, F.lit(snapshot_date))


def export_snapshots(exports: DataFrame) -> DataFrame:
    """Build location snapshots from raw full exports, cleaning each ``export_date`` separately."""
    deduplicated_df = deduplicate(
        CUSTOMERS.typed(exports, "export_date"), [*CUSTOMERS.keys, "export_date"]
    )
    return _as_snapshots(deduplicated_df, F.col("export_date"))


def build_customer_history(
    history: DataFrame | None, snapshots: DataFrame
) -> DataFrame:
    """Merge snapshots into the customer history. Only a new city or state opens a version."""
    return merge_scd2_snapshots(
        history, snapshots, "customer_id", TRACKED_CUSTOMER_COLUMNS
    )


def _as_snapshots(customers: DataFrame, snapshot_date: Column) -> DataFrame:
    return customers.filter("customer_id IS NOT NULL").select(
        "customer_id",
        "customer_city",
        "customer_state",
        F.col("customer_zip_code_prefix").alias("customer_zip_prefix"),
        snapshot_date.alias("valid_from"),
    )
