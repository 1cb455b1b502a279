"""Slowly changing dimensions (SCD Type 2): one row per version, valid over a date range.

An entity has at most one row per snapshot date, so the windows here are bounded by the number of
snapshots, not by the size of the data.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import resolve_foreign_key, union_all


def merge_scd2_snapshots(
    history: DataFrame | None,
    snapshots: DataFrame,
    key: str,
    tracked_columns: Sequence[str],
) -> DataFrame:
    """Merge any number of snapshots into the history in date order, using a single shuffle.

    ``snapshots`` has one row per ``key`` and ``valid_from``. A row opens a version if the entity
    is new or any of ``tracked_columns`` differs from the previous version, which then closes on
    that date. Untracked columns keep the version's initial values. Rows older than the current
    version are ignored, so replaying a snapshot is idempotent.
    """
    key_window = Window.partitionBy(key)
    date_window = key_window.orderBy("valid_from", F.desc("is_stored"))
    timeline = snapshots.withColumn("is_stored", F.lit(False))
    if history is not None:
        current = history.filter("is_current").withColumn("is_stored", F.lit(True))
        current_since = F.max(F.when(F.col("is_stored"), F.col("valid_from"))).over(
            key_window
        )
        timeline = (
            union_all([current, timeline])
            .withColumn("current_since", current_since)
            .filter("current_since IS NULL OR valid_from >= current_since")
        )
    tracked_values = F.struct(*tracked_columns)
    merged = (
        timeline.withColumn(
            "same_as_before",
            F.lag(tracked_values).over(date_window).eqNullSafe(tracked_values),
        )
        .filter("NOT same_as_before")
        .withColumn("valid_to", F.lead("valid_from").over(date_window))
        .withColumn("is_current", F.isnull("valid_to"))
        .drop("is_stored", "current_since", "same_as_before")
    )
    return (
        merged
        if history is None
        else history.filter("NOT is_current").unionByName(merged)
    )


def join_as_of(df: DataFrame, history: DataFrame, key: str, date_col: str) -> DataFrame:
    """Join each row to the version that was valid on its ``date_col`` (a point-in-time join).

    A date before the entity's history matches its earliest version. If the entity has no version,
    the added columns and ``key`` are null.
    """
    date_window = Window.partitionBy(key).orderBy(
        "valid_from", F.asc_nulls_last("valid_to")
    )
    versions = history.withColumn("is_earliest", F.row_number().over(date_window) == 1)
    has_started = F.col("is_earliest") | (F.col("valid_from") <= F.col(date_col))
    not_expired = F.isnull("valid_to") | (F.col(date_col) < F.col("valid_to"))
    return resolve_foreign_key(df, versions, key, has_started, not_expired).drop(
        "is_earliest"
    )
