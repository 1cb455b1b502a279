"""Keyed warehouse tables with incremental merges and stable surrogate keys."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import union_all
from tallyhouse.operators.sieve import (
    bloom_semi_join,
    build_bloom_filter,
    split_by_bloom_filter,
    bloom_anti_join_low_overlap,
)
from tallyhouse.operators.upsert import upsert
from tallyhouse.session import written
from tallyhouse.sources.warehouse import Warehouse, repartition_for_write


@dataclass(frozen=True)
class Table:
    """A warehouse table with one row per non-null natural key.

    The surrogate key and ``insert_only`` columns are set on insert and never updated.
    """

    name: str
    keys: tuple[str, ...]
    surrogate_key: str | None = None
    partition_by: str | None = None
    insert_only: tuple[str, ...] = ()

    def changes(self, target_df: DataFrame, source_df: DataFrame) -> DataFrame:
        """Return the ``upsert`` result, excluding rows whose outcome is 'unchanged'."""
        merged_df = upsert(
            target_df, source_df, self.keys, (self.surrogate_key, *self.insert_only)
        )
        return merged_df.filter("outcome != 'unchanged'")


def merge(
    warehouse: Warehouse,
    table: Table,
    source_df: DataFrame,
    partitions_df: DataFrame | None = None,
) -> None:
    """Idempotently upsert ``source_df`` into the table, creating the table if needed.

    ``partitions_df`` enables partition pruning. Its single column must list every partition that
    may contain the source keys.
    """
    if table.name not in warehouse:
        save(warehouse, table, source_df)
        return
    changes_df = table.changes(
        _read_partitions(warehouse, table, partitions_df), source_df
    )
    apply_changes(warehouse, table, written(changes_df.filter("outcome != 'kept'")))


def audited_merge(
    warehouse: Warehouse, table: Table, source_df: DataFrame
) -> DataFrame:
    """Merge into an existing table and return the inserted, updated and target-only rows."""
    changes_df = written(table.changes(warehouse.read(table.name), source_df))
    apply_changes(warehouse, table, changes_df.filter("outcome != 'kept'"))
    return changes_df


def with_outcomes(df: DataFrame, changes_df: DataFrame, table: Table) -> DataFrame:
    """Add the ``outcome`` column from an ``audited_merge`` to the table rows in ``df``."""
    candidates_df, unchanged_df = split_by_bloom_filter(
        df, build_bloom_filter(changes_df, table.keys), table.keys
    )
    joined_df = candidates_df.join(
        changes_df.select(*table.keys, "outcome"), list(table.keys), "left"
    )
    audited_df = union_all([joined_df, unchanged_df])
    return audited_df.select(*df.columns, "outcome").fillna({"outcome": "unchanged"})


def synchronise(
    warehouse: Warehouse,
    table: Table,
    scope_df: DataFrame | None,
    source_df: DataFrame,
    partitions_df: DataFrame | None = None,
) -> None:
    """Upsert ``source_df`` and delete the in-scope target rows that are missing from it.

    ``scope_df`` selects target rows by column values, such as the order IDs in a micro-batch, or
    is None for the whole table. ``partitions_df`` prunes partitions, as in ``merge``.
    """
    if table.name not in warehouse:
        save(warehouse, table, source_df)
        return
    target_df = _read_partitions(warehouse, table, partitions_df)
    if scope_df is not None:
        target_df = bloom_semi_join(target_df, scope_df, scope_df.columns)
    changes_df = table.changes(target_df, source_df).replace(
        "kept", "withdrawn", "outcome"
    )
    apply_changes(warehouse, table, written(changes_df))


def insert_absent(warehouse: Warehouse, table: Table, source_df: DataFrame) -> None:
    """Insert rows with new keys, without rewriting existing files."""
    if table.name in warehouse:
        source_df = source_df.join(warehouse.read(table.name), list(table.keys), "anti")
    save(warehouse, table, source_df, replacing=())


def apply_changes(warehouse: Warehouse, table: Table, changes_df: DataFrame) -> None:
    """Apply 'inserted', 'updated' and 'withdrawn' rows, given in the ``upsert`` output schema.

    Only partitions containing the previous version of a changed row are rewritten; others are
    appended to. ``changes_df`` is read several times, so it should be materialized first.
    """
    previous_partition = (
        F.col("previous")[table.partition_by] if table.partition_by else F.lit(None)
    )
    change_count, partitions = changes_df.agg(
        F.count("*"), F.collect_set(previous_partition)
    ).first()
    if not change_count:
        return
    replacing = partitions if table.partition_by else None
    target_df = warehouse.read(table.name, replacing)
    outdated_df = changes_df.filter("outcome != 'inserted'")
    retained_df = bloom_anti_join_low_overlap(target_df, outdated_df, table.keys)
    upserts_df = changes_df.filter("outcome != 'withdrawn'").select(*target_df.columns)
    save(warehouse, table, upserts_df.unionByName(retained_df), replacing)


def save(
    warehouse: Warehouse,
    table: Table,
    df: DataFrame,
    replacing: Collection[int] | None = None,
) -> None:
    """Write ``df``, overwriting the whole table or only the partitions listed in ``replacing``."""
    if table.partition_by:
        df = repartition_for_write(df, table.partition_by)
    key_column, metrics = table.surrogate_key, {}
    if key_column:
        max_key = max_surrogate_key(warehouse, table)
        df = _assign_surrogate_keys(df, key_column, max_key)
        metrics["last_key"] = F.greatest(F.max(key_column), F.lit(max_key))
    if replacing is None:
        write_metrics = warehouse.replace(table.name, df, table.partition_by, **metrics)
    else:
        write_metrics = warehouse.append(
            table.name, df, table.partition_by, replacing, **metrics
        )
    if key_column:
        warehouse.state[f"last_key.{table.name}"] = write_metrics["last_key"]


def max_surrogate_key(warehouse: Warehouse, table: Table) -> int:
    """Return the highest surrogate key assigned so far. Later inserts get higher keys."""
    return warehouse.state.get(f"last_key.{table.name}", 0)


def _read_partitions(
    warehouse: Warehouse, table: Table, partitions_df: DataFrame | None
) -> DataFrame:
    partitions = (
        None
        if partitions_df is None
        else {row[0] for row in partitions_df.distinct().collect()}
    )
    return warehouse.read(table.name, partitions)


def _assign_surrogate_keys(df: DataFrame, key_column: str, max_key: int) -> DataFrame:
    """Assign surrogate keys to rows that lack one, and place the key column first.

    Keys are generated in the write tasks. Each task has its own range and commits once, so keys
    are unique without a global sort, even with task retries. A 64-bit hash of the natural key
    would collide at billions of rows.
    """
    new_key = F.monotonically_increasing_id() + (max_key + 1)
    key_expr = F.coalesce(key_column, new_key) if key_column in df.columns else new_key
    return df.select(
        key_expr.alias(key_column), *(name for name in df.columns if name != key_column)
    )
