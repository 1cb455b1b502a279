"""Raw data profiling: column statistics, skewed keys and rows missed by incremental extracts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions import alias_columns
from tallyhouse.functions.dates import timestamp_ntz_literal
from tallyhouse.functions.measures import most_frequent
from tallyhouse.functions.text import as_time, trimmed
from tallyhouse.market import StoredMarket, open_market
from tallyhouse.operators.joins import join_lookup, union_all
from tallyhouse.plans.control import EPOCH
from tallyhouse.plans.extract import EVENT_TIME_COLUMNS
from tallyhouse.session import from_records
from tallyhouse.sources.schemas import EXPORT_COLUMNS
from tallyhouse.sources.warehouse import MissingTableError

_SKETCH_SIZE = 10_000
# Pre-merge the per-task sketches into this many groups so that no single task receives them all.
_MERGE_GROUPS = 256


def raw_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return null, padded and distinct counts, max length and top value for each export column.

    Each table is scanned once, and all metrics are derived from a single set of value counts.
    """
    market = open_market(spark, folder)
    all_columns = [
        (table, name) for table, columns in EXPORT_COLUMNS.items() for name in columns
    ]

    def unpivot_table(table: str) -> DataFrame:
        columns = EXPORT_COLUMNS[table]
        values = market.raw(table).select(
            F.posexplode(F.array(*columns)).alias("place", "value")
        )
        # Using an index instead of the table and column names halves the shuffle size.
        column_no = F.col("place") + all_columns.index((table, columns[0]))
        return values.select(column_no.alias("column_no"), "value")

    value_counts = (
        union_all(map(unpivot_table, EXPORT_COLUMNS))
        .groupBy("column_no", "value")
        .count()
    )
    value, frequency = F.col("value"), F.col("count")
    metrics = {
        "row_count": F.sum(frequency),
        "missing_count": F.sum(F.when(value.isNull(), frequency)),
        "padded_count": F.sum(F.when(value != trimmed(value), frequency)),
        "distinct_count": F.count(value),
        "max_length": F.max(F.length(value)),
        "top_value": most_frequent("value", "count"),
        "top_count": F.max(F.when(value.isNotNull(), frequency)),
    }
    column_stats = value_counts.groupBy("column_no").agg(*alias_columns(metrics))
    # Empty tables produce no values, but their columns must still appear in the report.
    column_names = from_records(
        spark,
        [(index, *column) for index, column in enumerate(all_columns)],
        "column_no int, table_name string, column_name string",
    )
    profiles = column_names.join(F.broadcast(column_stats), "column_no", "left").drop(
        "column_no"
    )
    return profiles.fillna(0, [name for name in metrics if name.endswith("_count")])


def approx_heavy_keys(
    spark: SparkSession, folder: str, share: float = 0.005
) -> DataFrame:
    """Find seller, product and order IDs that account for at least ``share`` of raw order lines.

    These keys cause join skew. A fixed-size frequent-items sketch finds them in one pass without
    shuffling the keys, with a count error well below 0.1% of all rows. To avoid false negatives,
    the reporting threshold is 75% of ``share``.
    """
    columns = ["seller_id", "product_id", "order_id"]
    min_share = 0.75 * share
    top_k = int(2 / min_share)
    max_items_tracked = F.lit(max(_SKETCH_SIZE, 10 * top_k))
    accumulate_exprs, combine_exprs = (
        [
            F.call_function(function, name, max_items_tracked).alias(name)
            for name in columns
        ]
        for function in ("approx_top_k_accumulate", "approx_top_k_combine")
    )
    frequent_items = F.call_function("approx_top_k_estimate", "sketch", F.lit(top_k))
    order_items = open_market(spark, folder).raw("raw_order_items")
    return (
        order_items.withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(F.count("*").alias("rows"), *accumulate_exprs)
        # Group by a constant so that an empty table yields no rows rather than an empty merge.
        .groupBy(F.lit("all").alias("scope"))
        .agg(F.sum("rows").alias("all_rows"), *combine_exprs)
        .unpivot("all_rows", columns, "column_name", "sketch")
        .select("*", F.inline(frequent_items).alias("key_value", "approx_rows"))
        .filter("key_value IS NOT NULL")
        .filter(F.col("approx_rows") >= F.col("all_rows") * min_share)
        .select("column_name", "key_value", "approx_rows")
    )


def watermark_missed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the orders and reviews that daily watermark extracts skip, for sizing a backfill.

    A row is missed if it has no parseable event time, or if its event time is at or before the
    watermark set by rows that landed on earlier days. Raises ``MissingTableError`` if ``folder``
    is a warehouse, which never contains these rows.
    """
    market = open_market(spark, folder)
    if isinstance(market, StoredMarket):
        raise MissingTableError(
            "A warehouse does not hold the rows that its extracts missed; "
            "give watermark_missed_rows the folder of the raw tables"
        )
    events = union_all(
        market.raw(table).select(
            F.lit(table).alias("table_name"),
            "row_no",
            "order_id",
            as_time(column).alias("event_time"),
            F.to_date("landed_at").alias("landed_on"),
        )
        for table, column in EVENT_TIME_COLUMNS.items()
    )
    # Compute the running maximum over daily aggregates rather than individual rows.
    day_keys = ["table_name", "landed_on"]
    window = Window.partitionBy("table_name").orderBy("landed_on")
    prior_max = F.max("newest").over(window.rowsBetween(Window.unboundedPreceding, -1))
    watermarks = (
        events.groupBy(*day_keys)
        .agg(F.max("event_time").alias("newest"))
        .select(
            *day_keys,
            F.greatest(prior_max, timestamp_ntz_literal(EPOCH)).alias("watermark"),
        )
    )
    reason = F.when(F.isnull("event_time"), "no_time").otherwise("behind_watermark")
    return (
        join_lookup(events, watermarks, day_keys)
        .filter("event_time IS NULL OR event_time <= watermark")
        .withColumn("reason", reason)
        .drop("landed_on")
    )
