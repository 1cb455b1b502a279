"""Validate the exports and the stored star schema against the warehouse's declared constraints.

Each check is named ``table:rule:column``, and the report splits that name into three columns.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.text import as_time
from tallyhouse.market import open_market
from tallyhouse.model.dimensions import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_GEOGRAPHY,
    DIM_PRODUCT,
    DIM_SELLER,
    in_calendar,
)
from tallyhouse.model.fact import FACT_ORDERS
from tallyhouse.operators.checks import key_integrity, measure, repeated_keys
from tallyhouse.operators.joins import union_all
from tallyhouse.plans.load import loaded_warehouse
from tallyhouse.quality.gate import current_version_check
from tallyhouse.sources.raw import Source
from tallyhouse.sources.warehouse import Warehouse

# Maps each export's primary key to the exports that reference it by a column of the same name.
_EXPORT_KEYS = {
    ("raw_orders", "order_id"): ("raw_order_items", "raw_payments", "raw_reviews"),
    ("raw_customers", "customer_id"): ("raw_orders",),
    ("raw_products", "product_id"): ("raw_order_items",),
    ("raw_sellers", "seller_id"): ("raw_order_items",),
    ("raw_category_names", "product_category_name"): (),
}

# Maps each unique key in the star schema to the fact table's foreign keys that reference it.
_STAR_KEYS = {
    (DIM_DATE.name, "date_key"): ("order_date_key", "delivery_date_key"),
    (DIM_CUSTOMER.name, "customer_key"): ("customer_key",),
    (DIM_PRODUCT.name, "product_key"): ("product_key",),
    (DIM_PRODUCT.name, "product_id"): (),
    (DIM_SELLER.name, "seller_key"): ("seller_key",),
    (DIM_SELLER.name, "seller_id"): (),
    (DIM_GEOGRAPHY.name, "geo_key"): (),
    (DIM_GEOGRAPHY.name, "zip_code_prefix"): (),
    (FACT_ORDERS.name, "order_key"): (),
}


def check_export_constraints(source: Source) -> DataFrame:
    """Check raw exports for null, duplicate and orphaned keys and for invalid values."""
    key_checks = [
        key_integrity(
            source(table).select(key),
            {
                f"{child}:foreign_key:{key}": source(child).select(key)
                for child in child_tables
            },
            not_null=f"{table}:not_null:{key}",
            unique=f"{table}:unique:{key}",
        )
        for (table, key), child_tables in _EXPORT_KEYS.items()
    ]
    date_checks = {
        f"raw_orders:in_calendar:{column}": F.count_if(~in_calendar(as_time(column)))
        for column in ("order_purchase_timestamp", "order_delivered_customer_date")
    }
    valid_status_count = F.count_if(F.col("status").isin("success", "failed"))
    status_checks = {"load_log:in_set:status": F.count("*") - valid_status_count}
    return _build_report(
        [
            *key_checks,
            measure(source("raw_orders"), date_checks),
            measure(source("load_log"), status_checks),
        ]
    )


def check_star_constraints(warehouse: Warehouse) -> DataFrame:
    """Check the stored star schema against the constraints a relational database would enforce."""
    fact_df = warehouse.read(FACT_ORDERS.name)
    customers_df = warehouse.read(DIM_CUSTOMER.name)
    checks = [
        key_integrity(
            warehouse.read(table).select(key),
            {
                f"{FACT_ORDERS.name}:foreign_key:{name}": fact_df.select(name)
                for name in foreign_keys
            },
            not_null=f"{table}:not_null:{key}",
            unique=f"{table}:unique:{key}",
        )
        for (table, key), foreign_keys in _STAR_KEYS.items()
    ]
    for table, df in ((FACT_ORDERS, fact_df), (DIM_CUSTOMER, customers_df)):
        null_checks = {
            f"{table.name}:not_null:{key}": F.count_if(F.isnull(key))
            for key in table.keys
        }
        checks.append(measure(df, null_checks))
    composite_key = ",".join(FACT_ORDERS.keys)
    checks.append(
        repeated_keys(
            fact_df, FACT_ORDERS.keys, f"{FACT_ORDERS.name}:unique:{composite_key}"
        )
    )
    checks.append(
        current_version_check(
            customers_df, f"{DIM_CUSTOMER.name}:one_current:customer_id"
        )
    )
    return _build_report(checks)


def constraint_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Count violations of each declared constraint in the exports and the run log."""
    return check_export_constraints(open_market(spark, folder).raw)


def star_schema_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Count key violations in the star schema, building it first if ``folder`` holds raw tables."""
    warehouse = Warehouse(spark, folder)
    return check_star_constraints(
        warehouse if warehouse.version else loaded_warehouse(spark, folder)
    )


def _build_report(checks: Iterable[DataFrame]) -> DataFrame:
    name_parts = F.split("check_name", ":")
    return union_all(checks).select(
        name_parts[0].alias("table_name"),
        name_parts[1].alias("rule"),
        name_parts[2].alias("column_name"),
        "violations",
        (F.col("violations") == 0).alias("passed"),
    )
