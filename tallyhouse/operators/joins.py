"""Many-to-one joins that let adaptive query execution (AQE) split skewed partitions.

Spark splits a skewed join only if both sides come straight from a shuffle. A side that was just
grouped by the join key is not shuffled again, so the hot key ends up in one task. Also joining on
the key's hash requires a new partitioning, which forces both sides to shuffle. No join hints are
used: Spark still broadcasts a side whenever its measured size is small enough.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup_df`` with few rows per join key."""
    key_aliases = {key: f"found_{key}" for key in ([on] if isinstance(on, str) else on)}
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases),
        _equi_join_conditions(key_aliases),
        how,
    ).drop(*key_aliases.values())


def resolve_foreign_key(
    df: DataFrame, dimension_df: DataFrame, key: str, *conditions: Column
) -> DataFrame:
    """Left join ``df`` to a dimension, setting ``key`` to null for unmatched rows."""
    key_aliases = {key: f"sought_{key}"}
    on = [*_equi_join_conditions(key_aliases), *conditions]
    return (
        df.withColumnsRenamed(key_aliases)
        .join(dimension_df, on, "left")
        .drop(key_aliases[key])
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _equi_join_conditions(key_aliases: Mapping[str, str]) -> list[Column]:
    conditions = [F.col(key) == F.col(alias) for key, alias in key_aliases.items()]
    return [*conditions, F.hash(*key_aliases) == F.hash(*key_aliases.values())]
