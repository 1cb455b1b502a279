"""Choosing one row among the copies of a key."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.sieve import (
    build_duplicate_bloom_filter,
    split_by_bloom_filter,
)

KeepStrategy = Literal["first", "last"]

_KEEP_AGGREGATES = {"first": F.min_by, "last": F.max_by}


def deduplicate(
    rows: DataFrame,
    keys: Sequence[str],
    keep: KeepStrategy = "first",
    order: str = "row_no",
) -> DataFrame:
    """The first or last row of each key by the unique column ``order``, and its ``copies``.

    Null keys count as one key. This is an aggregation rather than a window, so copies collapse
    before the shuffle, and columns that nothing reads later are never carried.
    """
    position = F.col(order)
    chosen = [
        _KEEP_AGGREGATES[keep](name, position).alias(name)
        for name in rows.columns
        if name not in keys
    ]
    return rows.groupBy(*keys).agg(*chosen, F.count(position).alias("copies"))


def deduplicate_with_bloom_filter(
    rows: DataFrame,
    keys: Sequence[str],
    keep: KeepStrategy = "first",
    order: str = "row_no",
) -> DataFrame:
    """The rows of ``one_per_key``, shuffling only the keys' hashes and the rows that may be copies.

    ``rows`` are read three times, and the result is not partitioned by key.
    """
    repeated, single = split_by_bloom_filter(
        rows, build_duplicate_bloom_filter(rows, keys), keys
    )
    is_placed = F.isnotnull(order)
    values = [name for name in rows.columns if name not in keys]
    alone = single.select(
        *keys,
        *(F.when(is_placed, F.col(name)).alias(name) for name in values),
        is_placed.cast("long").alias("copies"),
    )
    return alone.unionByName(deduplicate(repeated, keys, keep, order))
