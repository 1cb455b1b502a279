"""Order-level streaming jobs: staging, status tracking and flagging unpaid orders.

An order is partitioned by the month of its earliest row, so a late row can move it to an earlier
partition. A micro-batch reads only the partitions between its orders' earliest and latest rows.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.dates import month_key, timestamp_ntz_literal
from tallyhouse.functions.text import as_time
from tallyhouse.model.cleaning import ORDERS
from tallyhouse.operators.joins import union_all
from tallyhouse.plans.control import now
from tallyhouse.sources.raw import Source
from tallyhouse.sources.tables import Table, synchronise
from tallyhouse.sources.warehouse import Warehouse, repartition_for_write
from tallyhouse.streaming.runner import StreamSources

STAGED_ORDERS = "streamed_orders"
QUARANTINED_ORDERS = "streamed_orders_quarantine"
ORDER_STATES = Table("order_states", ("order_id",), partition_by="landed_month")
UNPAID_ORDERS = Table("unpaid_orders", ("order_id",), partition_by="landed_month")

_AWAITING_PAYMENT = "orders_awaiting_payment"
_WATERMARK_KEY = "clock.unpaid_orders"


def stage_orders(
    source: Source, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append raw orders to staging, partitioned by purchase month, without deduplicating.

    Rows with a missing order ID or no valid purchase timestamp are quarantined instead.
    """

    def process_batch(batch_df: DataFrame) -> None:
        timestamped_df = batch_df.withColumn("loaded_at", timestamp_ntz_literal(now()))
        is_valid = F.isnotnull("order_id") & F.isnotnull("purchased_at")
        valid_df = timestamped_df.filter(is_valid).withColumn(
            "order_month", month_key("purchased_at")
        )
        warehouse.append(
            STAGED_ORDERS, repartition_for_write(valid_df, "order_month"), "order_month"
        )
        warehouse.append(
            QUARANTINED_ORDERS, repartition_for_write(timestamped_df.filter(~is_valid))
        )

    sources = StreamSources(source)
    purchased_at = as_time("order_purchase_timestamp")
    orders_df = sources.read(ORDERS.source).withColumn("purchased_at", purchased_at)
    return sources.start(orders_df, warehouse, STAGED_ORDERS, process_batch, every)


def track_order_states(
    source: Source, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Track each order's first and latest status, delivery time and number of versions received."""

    def process_batch(batch_df: DataFrame) -> None:
        _replace_order_rows(warehouse, ORDER_STATES, batch_df, batch_df)

    sources = StreamSources(source)
    orders_df = ORDERS.typed(sources.read(ORDERS.source), "landed_at").filter(
        "order_id IS NOT NULL"
    )
    delivered_at = F.col("order_delivered_customer_date")
    states_df = orders_df.groupBy("order_id").agg(
        F.min_by("order_status", "row_no").alias("first_status"),
        F.max_by("order_status", "row_no").alias("latest_status"),
        F.max_by(delivered_at, F.when(delivered_at.isNotNull(), F.col("row_no"))).alias(
            "delivered_at"
        ),
        F.count("*").alias("versions"),
        F.max("landed_at").alias("last_landed_at"),
        month_key(F.min("landed_at")).alias("landed_month"),
    )
    return sources.start(states_df, warehouse, ORDER_STATES.name, process_batch, every)


def flag_unpaid_orders(
    source: Source, warehouse: Warehouse, every: str | None = None, grace_days: int = 7
) -> StreamingQuery:
    """Maintain a table of orders for which no payment landed within ``grace_days``.

    Deadlines are compared with the latest order's landing time rather than wall-clock time, so
    replays are deterministic. Unpaid orders are held in a separate table until their deadline
    passes. A flag is retracted if a payment that landed on time arrives in a later batch.
    """

    def process_batch(batch_df: DataFrame) -> None:
        candidates_df = changed_df = batch_df.filter("first_seen_at IS NOT NULL")
        is_overdue = F.col("deadline") < timestamp_ntz_literal(
            _advance_watermark(warehouse, changed_df)
        )
        if _AWAITING_PAYMENT in warehouse:
            pending_df = warehouse.read(_AWAITING_PAYMENT).join(
                changed_df, "order_id", "anti"
            )
            candidates_df = changed_df.unionByName(pending_df)
        unpaid_df = candidates_df.filter(
            "first_payment_at IS NULL OR first_payment_at > deadline"
        )
        warehouse.replace(_AWAITING_PAYMENT, unpaid_df.filter(~is_overdue))
        overdue_df = unpaid_df.filter(is_overdue).drop("last_landed_at")
        _replace_order_rows(warehouse, UNPAID_ORDERS, candidates_df, overdue_df)

    sources = StreamSources(source)
    events_df = union_all(
        sources.read(table).select("order_id", F.col("landed_at").alias(time_column))
        for table, time_column in (
            ("raw_orders", "ordered_at"),
            ("raw_payments", "paid_at"),
        )
    )
    first_seen = F.min("ordered_at")
    timelines_df = (
        events_df.filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            first_seen.alias("first_seen_at"),
            (first_seen + F.make_dt_interval(F.lit(grace_days))).alias("deadline"),
            F.min("paid_at").alias("first_payment_at"),
            F.max("ordered_at").alias("last_landed_at"),
            month_key(first_seen).alias("landed_month"),
        )
    )
    return sources.start(
        timelines_df, warehouse, UNPAID_ORDERS.name, process_batch, every
    )


def _replace_order_rows(
    warehouse: Warehouse, table: Table, affected_df: DataFrame, source_df: DataFrame
) -> None:
    """Replace the table's rows for the orders in ``affected_df`` with ``source_df``."""
    ranges_df = affected_df.select(
        "landed_month", month_key("last_landed_at").alias("last")
    ).distinct()
    exploded_df = ranges_df.select(
        F.explode(F.sequence("landed_month", "last")).alias("month")
    )
    months_df = exploded_df.filter("month % 100 BETWEEN 1 AND 12")
    synchronise(warehouse, table, affected_df.select("order_id"), source_df, months_df)


def _advance_watermark(warehouse: Warehouse, changed_df: DataFrame) -> datetime:
    """Update and return the latest order landing time seen, which is committed with the batch."""
    previous = datetime.fromisoformat(
        warehouse.state.get(_WATERMARK_KEY, datetime.min.isoformat())
    )
    (batch_max,) = changed_df.select(F.max("last_landed_at")).first()
    watermark = max(previous, batch_max or previous)
    warehouse.state[_WATERMARK_KEY] = watermark.isoformat()
    return watermark
