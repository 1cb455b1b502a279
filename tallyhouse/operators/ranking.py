"""Ranks, running sums and exact quantiles over groups that are too large for one task.

A window sends each group, or the whole table, to a single task. These operators range-partition by
the sort order instead. Each partition sums its own rows, then adds the preceding partitions' totals.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName
from tallyhouse.session import checkpoint

SortOrder = Sequence[ColumnOrName]


def range_partition(df: DataFrame, order: SortOrder) -> DataFrame:
    """Range-partition by ``order`` and add the partition ID as ``slice``.

    The result is checkpointed, because the range boundaries are sampled and could change on
    recomputation.
    """
    return checkpoint(
        df.repartitionByRange(*order).withColumn("slice", F.spark_partition_id())
    )


def with_running_sums(
    partitioned_df: DataFrame,
    order: SortOrder,
    within: Sequence[str] = (),
    **values: ColumnOrName
) -> DataFrame:
    """Add a per-group running sum, including the current row, for each of the named ``values``.

    ``partitioned_df`` must come from ``range_partition`` with the same order, which must have no
    ties within a group.
    """
    # Use a struct as the join key so that null group keys also match.
    join_key = F.struct("slice", *within).alias("piece")
    totals_df = partitioned_df.groupBy("slice", *within).agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    # A group has one total per partition, so this window is bounded by the number of partitions.
    group_window = Window.partitionBy(*within).orderBy("slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets_df = totals_df.select(
        join_key, *(F.sum(name).over(preceding_window).alias(name) for name in values)
    )
    running_window = (
        Window.partitionBy("piece")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sums = {
        name: F.zeroifnull(name) + F.sum(value).over(running_window)
        for name, value in values.items()
    }
    return (
        partitioned_df.select("*", join_key)
        .join(offsets_df, "piece", "left")
        .withColumns(sums)
        .drop("piece")
    )


def with_row_number(
    df: DataFrame, order: SortOrder, name: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number within each group, without moving the group to a single task."""
    partitioned_df = range_partition(df, [*within, *order])
    return with_running_sums(partitioned_df, order, within, **{name: F.lit(1)}).drop(
        "slice"
    )


def top_n(df: DataFrame, order: SortOrder, n: int) -> DataFrame:
    """Return the first ``n`` rows with their ``rank_no``. Only these are ranked in a single task."""
    rank_no = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(n).select(rank_no.alias("rank_no"), "*")


def order_statistics(
    df: DataFrame,
    columns: Sequence[str],
    positions: Callable[[Column], Sequence[Column]],
) -> dict[str, list]:
    """Return the exact values at the given positions of each column's ascending non-null values.

    ``positions`` maps the non-null count to 1-based positions. Columns with no non-null values are
    omitted. Duplicates are aggregated before the sort, so frequent values do not cause skew.
    """
    order = ["measure", "value"]
    unpivoted_df = df.unpivot([], list(columns), *order).dropna()
    partitioned_df = range_partition(
        unpivoted_df.groupBy(*order).agg(F.count("*").alias("copies")), order
    )
    column_counts_df = partitioned_df.groupBy("measure").agg(
        F.sum("copies").alias("size")
    )
    first_position = F.col("upto") - F.col("copies") + 1
    last_position = F.col("upto")
    values_at_positions = [
        F.max(F.when(position.between(first_position, last_position), F.col("value")))
        for position in positions(F.col("size"))
    ]
    statistics_df = (
        with_running_sums(partitioned_df, order, ["measure"], upto="copies")
        .join(F.broadcast(column_counts_df), "measure")
        .groupBy("measure")
        .agg(F.array(*values_at_positions))
    )
    return dict(statistics_df.collect())


def exact_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return each column's exact median, averaging the two middle values for an even count."""
    middle_values = order_statistics(
        df, columns, lambda n: [F.ceil(n / 2), F.floor(n / 2) + 1]
    )
    return {
        column: (lower + upper) / 2 for column, (lower, upper) in middle_values.items()
    }
