"""Tests for repeated star schema loads and data quality checks on the loaded tables."""

from datetime import date

import pytest

from tallyhouse.analytics.revenue import monthly_revenue
from tallyhouse.plans.dimensions import load_dim_product
from tallyhouse.quality.constraints import star_schema_checks
from tallyhouse.sqlspec import expand_query
from tests.support import assert_same_rows, connect_duckdb, collect_rows

SPRING = date(2019, 3, 1)
AUTUMN = date(2019, 9, 1)
PURCHASE_DATES = {"before": "2019-05-01", "after": "2019-10-01", "future": "2031-01-01"}
RAW_TABLES = {
    "raw_customers": [
        {"customer_id": "c", "customer_city": "ash", "customer_state": "AV"}
    ],
    "raw_products": [{"product_id": "p"}],
    "raw_sellers": [{"seller_id": "s"}],
    "raw_orders": [
        {
            "order_id": order_id,
            "customer_id": "c",
            "order_status": "shipped",
            "order_purchase_timestamp": day,
        }
        for order_id, day in PURCHASE_DATES.items()
    ],
    "raw_order_items": [
        {"order_id": order_id, "product_id": "p", "seller_id": "s", "price": "10"}
        for order_id in PURCHASE_DATES
    ],
}


def expected_upsert_rows(
    existing: list[tuple], incoming: list[tuple], key_width: int
) -> list[tuple]:
    old, new = ({row[:key_width]: row for row in rows} for rows in (existing, incoming))

    def classify_change(key: tuple) -> str:
        if key in old and key in new:
            return "unchanged" if old[key] == new[key] else "updated"
        return "kept" if key in old else "inserted"

    return [(*row, classify_change(key)) for key, row in (old | new).items()]


def test_products_are_upserted_but_never_deleted(spark, messy):
    sql = expand_query("SELECT * FROM clean_products WHERE product_id IS NOT NULL")
    archive_sql = f"FROM '{messy}/past_products.parquet'"
    connections = [
        connect_duckdb(messy, raw_products=archive_sql),
        connect_duckdb(messy),
    ]
    expected = expected_upsert_rows(
        *(conn.execute(sql).fetchall() for conn in connections), key_width=1
    )
    actual = collect_rows(load_dim_product(spark, messy))
    assert_same_rows([row[1:] for row in actual], expected)
    assert len({row[0] for row in actual} - {None}) == len(actual)
    assert {row[-1] for row in actual} == {"inserted", "updated", "unchanged", "kept"}
