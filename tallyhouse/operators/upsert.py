"""Keyed upsert, implemented as a pure DataFrame transformation."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    fixed: Collection[str] = (),
) -> DataFrame:
    """Upsert ``source_df`` into ``target_df`` and return all resulting rows.

    Source values, including nulls, overwrite target values, and no rows are deleted. Both sides
    must have unique, non-null ``keys``. The ``fixed`` columns keep their value from insertion,
    which is null if ``source_df`` lacks them.

    ``outcome`` is 'inserted', 'updated', 'unchanged', or 'kept' for rows absent from the source.
    The ``previous`` struct holds the target's original values of the non-key, non-fixed columns.
    """
    fixed = [name for name in target_df.columns if name in fixed]
    values = F.struct(
        *(name for name in target_df.columns if name not in (*keys, *fixed))
    )
    fixed_aliases = {
        name: f"initial_{name}" for name in fixed if name in source_df.columns
    }
    old_df = target_df.select(*keys, *fixed, values.alias("previous"))
    new_df = source_df.select(
        *keys, *fixed_aliases, values.alias("sent")
    ).withColumnsRenamed(fixed_aliases)

    target_values = F.col("previous")
    source_values = F.col("sent")
    # Struct comparison treats null fields as equal.
    outcome = (
        F.when(target_values.isNull(), "inserted")
        .when(source_values.isNull(), "kept")
        .when(target_values == source_values, "unchanged")
        .otherwise("updated")
    )
    fixed_values = {
        name: F.coalesce(name, alias) for name, alias in fixed_aliases.items()
    }
    return (
        old_df.join(new_df, list(keys), "full")
        .withColumns(
            {
                **fixed_values,
                "latest": F.coalesce(source_values, target_values),
                "outcome": outcome,
            }
        )
        .select("*", "latest.*")
        .select(*target_df.columns, "outcome", "previous")
    )
