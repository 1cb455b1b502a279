"""Review volume and scores over sliding windows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions import alias_columns
from tallyhouse.functions.text import as_time, as_whole_number
from tallyhouse.sources.raw import Source
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.runner import StreamSources, batch_marker

REVIEW_WINDOWS = "review_windows"


def monitor_reviews(
    source: Source, warehouse: Warehouse, every: str | None = None, days: int = 7
) -> StreamingQuery:
    """Maintain review count, low-score count and average score for windows starting each midnight.

    Duplicate reviews count once; distinct reviews of the same order are counted separately.
    """
    aggregations = {
        "reviews": F.count("*"),
        "low_reviews": F.count_if(F.col("score") <= 2),
        "total_score": F.sum("score"),
    }

    def process_batch(batch_df: DataFrame) -> None:
        windows_df = (
            batch_df.groupBy(F.window("created_at", f"{days} days", "1 day"))
            .agg(*alias_columns(aggregations))
            .select(F.to_date("window.start").alias("window_start"), *aggregations)
        )
        if REVIEW_WINDOWS in warehouse:
            combined_df = windows_df.unionByName(
                warehouse.read(REVIEW_WINDOWS).drop("avg_score")
            )
            windows_df = (
                combined_df.groupBy("window_start").sum().toDF(*combined_df.columns)
            )
        avg_score = F.col("total_score") / F.col("reviews")
        warehouse.replace(REVIEW_WINDOWS, windows_df.withColumn("avg_score", avg_score))

    sources = StreamSources(source)
    reviews_df = sources.read("raw_reviews").select(
        "review_id",
        "order_id",
        as_time("review_creation_date").alias("created_at"),
        as_whole_number("review_score").alias("score"),
    )
    valid_df = reviews_df.filter("created_at IS NOT NULL AND score IS NOT NULL")
    return sources.start(
        _deduplicate_stream(valid_df), warehouse, REVIEW_WINDOWS, process_batch, every
    )


def _deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    Streaming ``dropDuplicates`` would shuffle all duplicates of a row to one task. An aggregation
    combines them before the shuffle, and the batch marker identifies whether the row is new.
    """
    return (
        stream_df.withColumn("batch", batch_marker())
        .groupBy(*stream_df.columns)
        .agg((F.min("batch") == F.max("batch")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )
