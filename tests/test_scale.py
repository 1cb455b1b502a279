"""Tests for the physical plan properties that the jobs rely on to scale."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyhouse.analytics.revenue import monthly_revenue
from tallyhouse.market import open_market
from tallyhouse.session import checkpoint, new_scratch_path, get_shared_folder
from tests.support import final_plan, settings, write_tables

# Disable auto-broadcast and coalescing, and let partitions of a few kilobytes count as skewed.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.mark.parametrize(
    ("hot_key", "looked_up"),
    [
        ("order_id", "order_status"),
        ("customer_id", "customer_city"),
        ("seller_id", "seller_city"),
    ],
)
def test_hot_key_triggers_skew_join(spark, tmp_path, hot_key, looked_up):
    rows = [
        {
            **dict.fromkeys(
                ["order_id", "order_item_id", "customer_id", "seller_id"], f"{n**3:x}"
            ),
            "order_purchase_timestamp": "2019-01-01",
            "price": "1",
        }
        for n in range(12_000)
    ]
    skewed = [row | {hot_key: "0"} if n % 2 else row for n, row in enumerate(rows)]
    orders = skewed if hot_key == "customer_id" else rows
    folder = write_tables(
        tmp_path,
        raw_orders=orders,
        raw_order_items=skewed,
        raw_customers=rows,
        raw_sellers=rows,
    )
    with settings(spark, LARGE_SCALE_SETTINGS):
        lines = open_market(spark, folder).lines("order_item_id", looked_up)
        assert "skew=true" in final_plan(lines)
        assert len(lines.collect()) == len(rows)


def test_report_prunes_unused_tables_and_columns(spark, messy):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = final_plan(monthly_revenue(spark, messy))
    assert set(
        re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: (.*)", plan)))
    ) == {
        "row_no",
        "order_id",
        "order_status",
        "order_purchase_timestamp",
        "order_item_id",
        "price",
        "freight_value",
    }
    assert "partial_min_by" in plan


def test_checkpoints_and_scratch_tables_use_shared_folder(spark):
    shared_folder = get_shared_folder(spark).removeprefix("file:")
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    existing_checkpoints = set(checkpoint_dir.iterdir())
    df = checkpoint(spark.range(3).select(F.col("id") * 2))
    assert set(checkpoint_dir.iterdir()) > existing_checkpoints
    assert checkpoint_dir.is_relative_to(shared_folder)
    assert shared_folder in new_scratch_path(spark, "trial")
    assert df.count() == 3
