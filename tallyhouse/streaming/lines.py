"""Streaming jobs that join orders to their items to maintain the fact table and daily revenue.

A late row can update or retract an earlier one, which a stream-stream join cannot express.
Instead, each order's rows are held in keyed state, and a micro-batch receives only the rows of the
orders it affects. Earlier batches are not reread, however late a row arrives.

A wholesale order is too large for one state entry. Lines numbered above a threshold spill to an
overflow table by batch, and the state tracks which batches to read when that order next changes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.dates import month_key
from tallyhouse.functions.measures import total
from tallyhouse.model.cleaning import (
    ITEMS,
    ORDERS,
    PAYMENTS,
    REVIEWS,
    CleanedTableProvider,
    CleaningRules,
)
from tallyhouse.model.fact import FACT_ORDERS, is_reportable_sale, revenue
from tallyhouse.operators.dedupe import deduplicate
from tallyhouse.operators.joins import join_lookup, union_all
from tallyhouse.plans.control import now
from tallyhouse.plans.fact import fact_rows
from tallyhouse.session import enable_rocksdb_state_store
from tallyhouse.sources.raw import Source
from tallyhouse.sources.tables import synchronise
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.runner import StreamSources, batch_marker

DAILY_REVENUE = "daily_revenue"

_MAX_NUMBER_IN_STATE = 1000
_UNUSED_TEXT_COLUMNS = (
    "shipping_limit_date",
    "review_id",
    "review_comment_title",
    "review_comment_message",
    "review_creation_date",
    "review_answer_timestamp",
)


def maintain_fact(
    source: Source, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Keep the fact table equal to a batch load of all orders, items, payments and reviews so far.

    The customer, product and seller dimensions must be loaded first. Items are buffered until
    their order arrives.
    """
    sources = StreamSources(source)

    def read_as_struct(rules: CleaningRules) -> DataFrame:
        typed_df = rules.typed(sources.read(rules.source)).drop(*_UNUSED_TEXT_COLUMNS)
        payload = F.struct(*(name for name in typed_df.columns if name != "order_id"))
        return typed_df.select("order_id", payload.alias(rules.source))

    def process_batch(batch_df: DataFrame) -> None:
        affected_df = _read_affected_order_rows(warehouse, "fact_overflow", batch_df)
        order_ids_df = batch_df.filter("history IS NOT NULL").select("order_id")
        fact_df = fact_rows(warehouse, _clean_batch(affected_df), now().date())
        old_months_df = affected_df.filter("is_old").select(
            month_key("raw_orders.order_purchase_timestamp")
        )
        synchronise(warehouse, FACT_ORDERS, order_ids_df, fact_df, old_months_df)

    events_df = union_all(map(read_as_struct, (ORDERS, ITEMS, PAYMENTS, REVIEWS)))
    sequence_number = F.coalesce(
        "raw_order_items.order_item_id", "raw_payments.payment_sequential"
    )
    return sources.start(
        _remembered(events_df, sequence_number),
        warehouse,
        FACT_ORDERS.name,
        process_batch,
        every,
    )


def maintain_daily_revenue(
    source: Source, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain revenue, sold line item count and order count per purchase date.

    Each order has one purchase date, so all three measures are additive across orders. A
    micro-batch subtracts its orders' previous contributions and adds their current ones.
    """

    def process_batch(batch_df: DataFrame) -> None:
        affected_df = _read_affected_order_rows(warehouse, "revenue_overflow", batch_df)
        existing_dfs = (
            [warehouse.read(DAILY_REVENUE)] if DAILY_REVENUE in warehouse else []
        )
        by_date = union_all(
            [_compute_revenue_deltas(affected_df), *existing_dfs]
        ).groupBy("order_date")
        totals_df = by_date.agg(
            total("revenue").alias("revenue"),
            F.sum("line_items").alias("line_items"),
            F.sum("orders").alias("orders"),
        )
        warehouse.replace(DAILY_REVENUE, totals_df.filter("line_items > 0"))

    sources = StreamSources(source)
    purchase_date = F.to_date("order_purchase_timestamp")
    orders_df = ORDERS.typed(sources.read(ORDERS.source)).withColumn(
        "order_date", purchase_date
    )
    sold_on = F.when(is_reportable_sale(), F.col("order_date")).alias("sold_on")
    items_df = ITEMS.typed(sources.read(ITEMS.source))
    events_df = union_all(
        [
            orders_df.select("order_id", "row_no", sold_on),
            items_df.select(*ITEMS.keys, "row_no", revenue().alias("amount")),
        ]
    )
    history_df = _remembered(events_df, F.col("order_item_id"))
    return sources.start(history_df, warehouse, DAILY_REVENUE, process_batch, every)


def _remembered(events_df: DataFrame, sequence_number: Column) -> DataFrame:
    """Return a stateful stream with the ``history`` of each order affected by a micro-batch.

    A row whose ``sequence_number`` within its order is out of range or unparseable is emitted as
    ``overflow`` instead, and its batch is recorded in the order's ``overflowed_in``.
    """
    enable_rocksdb_state_store(events_df.sparkSession)
    value_columns = (name for name in events_df.columns if name != "order_id")
    record = F.struct(batch_marker().alias("batch"), *value_columns)
    fits_in_state = sequence_number.isNull() | sequence_number.try_cast("int").between(
        0, _MAX_NUMBER_IN_STATE
    )
    routed_df = events_df.filter("order_id IS NOT NULL").select(
        "order_id",
        F.when(fits_in_state, record).alias("kept"),
        F.when(~fits_in_state.eqNullSafe(True), record).alias("overflow"),
    )
    history_df = routed_df.groupBy("order_id").agg(
        F.collect_list("kept").alias("history"),
        F.collect_set("overflow.batch").alias("overflowed_in"),
    )
    overflow_df = routed_df.filter("overflow IS NOT NULL").drop("kept")
    return union_all([history_df, overflow_df]).withColumn("this_batch", batch_marker())


def _read_affected_order_rows(
    warehouse: Warehouse, overflow_table: str, batch_df: DataFrame
) -> DataFrame:
    """Return all rows so far for the batch's orders, saving new overflow to ``overflow_table``.

    ``is_old`` marks rows from earlier batches.
    """
    history_df = batch_df.select("order_id", "this_batch", F.inline("history"))
    state_df = history_df.withColumn(
        "is_old", F.col("batch") != F.col("this_batch")
    ).drop("this_batch")
    overflow_batches = dict(
        batch_df.select(F.explode("overflowed_in"), "this_batch").distinct().collect()
    )
    if not overflow_batches:
        return state_df
    (current_batch,) = set(overflow_batches.values())
    if current_batch in overflow_batches:
        new_overflow_df = batch_df.filter("overflow IS NOT NULL").select(
            "order_id", "overflow.*"
        )
        warehouse.append(overflow_table, new_overflow_df, batch=current_batch)
    large_orders_df = batch_df.filter("size(overflowed_in) > 0").select("order_id")
    overflow_df = join_lookup(
        warehouse.read(overflow_table, overflow_batches),
        large_orders_df,
        "order_id",
        "semi",
    )
    return state_df.unionByName(
        overflow_df.withColumn("is_old", F.col("batch") != current_batch)
    )


def _clean_batch(events_df: DataFrame) -> CleanedTableProvider:
    def clean_table(rules: CleaningRules) -> DataFrame:
        typed_df = events_df.filter(F.isnotnull(rules.source)).select(
            "order_id", f"{rules.source}.*"
        )
        return rules.finish(rules.choose(typed_df))

    return clean_table


def _compute_revenue_deltas(df: DataFrame) -> DataFrame:
    """Return each sold order's current measures, plus its previous measures negated.

    Order rows have a null line number, so a single deduplication covers both orders and items.
    """
    signed_df = df.selectExpr(
        "*", "explode(if(is_old, array(1L, -1L), array(1L))) AS sign"
    )
    deduplicated_df = deduplicate(signed_df, [*ITEMS.keys, "sign"])
    orders_df = deduplicated_df.groupBy("order_id", "sign").agg(
        F.max("sold_on").alias("order_date"),
        (total("amount") * F.col("sign")).alias("revenue"),
        (F.count("amount") * F.col("sign")).alias("line_items"),
    )
    sales_df = orders_df.filter("order_date IS NOT NULL AND line_items != 0")
    return sales_df.select(
        "order_date", "revenue", "line_items", F.col("sign").alias("orders")
    )
