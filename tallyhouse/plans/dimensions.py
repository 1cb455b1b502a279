"""Load the date dimension, the three SCD Type 1 dimensions and the SCD Type 2 customer dimension."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyhouse.market import EXPORT_DATE, Market, RawMarket, open_market
from tallyhouse.model import dimensions
from tallyhouse.model.cleaning import (
    CUSTOMERS,
    ORDERS,
    PRODUCTS,
    SELLERS,
    cleaned_products,
)
from tallyhouse.model.dimensions import (
    CALENDAR_YEARS,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_GEOGRAPHY,
    DIM_PRODUCT,
    DIM_SELLER,
)
from tallyhouse.plans.control import EARLIER_LOAD_DATE
from tallyhouse.session import run_in_parallel, written
from tallyhouse.sources.raw import parquet_source
from tallyhouse.sources.tables import (
    Table,
    audited_merge,
    insert_absent,
    merge,
    save,
    with_outcomes,
)
from tallyhouse.sources.warehouse import Warehouse

FACT_DIMENSIONS = (DIM_CUSTOMER, DIM_PRODUCT, DIM_SELLER)


def merge_calendar(warehouse: Warehouse, years: range = CALENDAR_YEARS) -> None:
    """Insert the dates in ``years`` that are missing from the date dimension."""
    years_df = warehouse.spark.range(years.start, years.stop, numPartitions=1)
    dates_df = dimensions.calendar_days(
        years_df.select(F.col("id").cast("int").alias("year"))
    )
    insert_absent(warehouse, DIM_DATE, dates_df)


def extend_calendar(warehouse: Warehouse, orders_df: DataFrame) -> None:
    """Add every year in which a cleaned order was purchased or delivered, without filling gaps."""
    order_years = F.array(
        F.year("order_purchase_timestamp"), F.year("order_delivered_customer_date")
    )
    years_df = (
        orders_df.select(F.explode(order_years).alias("year")).dropna().distinct()
    )
    insert_absent(warehouse, DIM_DATE, dimensions.calendar_days(years_df))


def merge_customers(warehouse: Warehouse, snapshots_df: DataFrame) -> None:
    """Merge customer location snapshots as SCD Type 2, closing and inserting versions in one write.

    Closed versions are never read or rewritten. Current versions are rewritten only if a
    customer's location changed.
    """
    if DIM_CUSTOMER.name not in warehouse:
        save(
            warehouse,
            DIM_CUSTOMER,
            dimensions.build_customer_history(None, snapshots_df),
        )
        return
    current_df = warehouse.read(DIM_CUSTOMER.name, [True])
    versions_df = dimensions.build_customer_history(current_df, snapshots_df)
    observation = Observation()
    changes_df = written(
        versions_df.filter("customer_key IS NULL OR NOT is_current").observe(
            observation,
            F.count("*").alias("changed"),
            F.count("customer_key").alias("closed"),
        )
    )
    if observation.get["closed"]:
        unchanged_df = current_df.join(changes_df, "customer_id", "anti")
        save(
            warehouse,
            DIM_CUSTOMER,
            changes_df.unionByName(unchanged_df),
            replacing=[True],
        )
    elif observation.get["changed"]:
        save(warehouse, DIM_CUSTOMER, changes_df, replacing=())


def merge_customer_exports(warehouse: Warehouse, snapshots_df: DataFrame) -> None:
    """Merge and commit each export's snapshot in its own transaction, oldest first.

    Snapshots are materialized once and partitioned by date, so each merge reads only its own export.
    """
    observation = Observation()
    snapshot_dates = F.collect_set("valid_from").alias("days")
    snapshots_df = written(
        snapshots_df.observe(observation, snapshot_dates), partition_by="valid_from"
    )
    for snapshot_date in sorted(observation.get["days"]):
        with warehouse.transaction():
            merge_customers(
                warehouse, snapshots_df.filter(F.col("valid_from") == snapshot_date)
            )


def merge_dimensions(
    warehouse: Warehouse,
    market: Market,
    run_date: date,
    tables: Collection[Table] = FACT_DIMENSIONS,
) -> None:
    """Merge the market's data into the given dimensions in parallel."""

    def merge_dimension(table: Table) -> None:
        if table is DIM_CUSTOMER:
            snapshot_df = dimensions.customer_snapshot(
                market.cleaned(CUSTOMERS), run_date
            )
            merge_customers(warehouse, snapshot_df)
        elif table is DIM_PRODUCT:
            merge(
                warehouse, table, dimensions.product_members(market.cleaned(PRODUCTS))
            )
        elif table is DIM_SELLER:
            merge(warehouse, table, dimensions.seller_members(market.cleaned(SELLERS)))
        else:
            merge(
                warehouse,
                DIM_GEOGRAPHY,
                dimensions.geography(market.raw("raw_geolocation")),
            )

    run_in_parallel(warehouse.spark, merge_dimension, tables)


def load_dim_geography(
    spark: SparkSession, folder: str, first_load_date: date = EARLIER_LOAD_DATE
) -> DataFrame:
    """Return the geography dimension after a load as of ``first_load_date`` and a full load."""
    warehouse = Warehouse.scratch(spark)
    for as_of in (first_load_date, None):
        geolocation_df = parquet_source(spark, folder, as_of)("raw_geolocation")
        with warehouse.transaction():
            merge(warehouse, DIM_GEOGRAPHY, dimensions.geography(geolocation_df))
    return warehouse.read(DIM_GEOGRAPHY.name)


def load_dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Load the archived and latest exports and return the product dimension with merge outcomes.

    Changed products are overwritten. Discontinued products are retained, since historical order
    lines reference them.
    """
    source = parquet_source(spark, folder)

    def build_members(export_name: str) -> DataFrame:
        products_df = cleaned_products(
            source(export_name), source("raw_category_names")
        )
        return dimensions.product_members(products_df)

    return _run_two_loads(
        DIM_PRODUCT,
        *run_in_parallel(spark, build_members, ["past_products", "raw_products"])
    )


def load_dim_seller(
    spark: SparkSession, folder: str, first_load_date: date = EARLIER_LOAD_DATE
) -> DataFrame:
    """Return the seller dimension with merge outcomes after an initial load and a full load."""

    def build_members(as_of: date | None) -> DataFrame:
        sellers_df = SELLERS.clean(parquet_source(spark, folder, as_of)(SELLERS.source))
        return dimensions.seller_members(sellers_df)

    return _run_two_loads(
        DIM_SELLER, build_members(first_load_date), build_members(None)
    )


def load_dim_customer(
    spark: SparkSession, folder: str, export_date: date = EXPORT_DATE
) -> DataFrame:
    """Return the customer location history after merging the archived exports, then the latest."""
    warehouse = Warehouse.scratch(spark)
    archived_df, latest_df = RawMarket(
        parquet_source(spark, folder), export_date
    ).customer_snapshots()
    merge_customer_exports(warehouse, archived_df)
    with warehouse.transaction():
        merge_customers(warehouse, latest_df)
    return warehouse.read(DIM_CUSTOMER.name)


def extend_dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return the date dimension extended to all purchases and deliveries; ``added`` flags new dates."""
    warehouse = Warehouse.scratch(spark)
    with warehouse.transaction():
        merge_calendar(warehouse)
    with warehouse.transaction():
        extend_calendar(warehouse, open_market(spark, folder).cleaned(ORDERS))
    return warehouse.read(DIM_DATE.name).withColumn(
        "added", ~dimensions.in_calendar("full_date")
    )


def _run_two_loads(
    table: Table, first_df: DataFrame, second_df: DataFrame
) -> DataFrame:
    """Run two loads and return the table with each row's merge outcome from the second."""
    warehouse = Warehouse.scratch(first_df.sparkSession)
    with warehouse.transaction():
        merge(warehouse, table, first_df)
    with warehouse.transaction():
        changes_df = audited_merge(warehouse, table, second_df)
    return with_outcomes(warehouse.read(table.name), changes_df, table)
