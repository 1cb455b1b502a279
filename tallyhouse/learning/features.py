"""Encode noisy measures and categories of any cardinality as features for linear models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName
from tallyhouse.functions.measures import signed_log
from tallyhouse.operators.joins import join_lookup

_NUM_FOLDS = 10
# Smoothing strength: a group effect estimated from this many rows is shrunk by half.
_SHRINKAGE = 5

Grouping = Sequence[ColumnOrName]


def with_features(
    df: DataFrame,
    entity_cols: Sequence[str],
    target: Column,
    groupings: Sequence[Grouping],
    measures: Sequence[Column],
) -> DataFrame:
    """Aggregate ``df`` by ``entity_cols``, the first of which is the id, and add ``features``.

    Each grouping is target-encoded, giving the mean and maximum group effect over an entity's rows.
    An effect is the group's mean ``target`` minus the global mean, computed out of fold to prevent
    target leakage. ``target`` must be null for any row the model must not train on.

    ``measures`` are aggregate expressions over ``df``. Each is log-scaled, which dampens data entry
    errors without dropping values, and is paired with a missing-value indicator.
    """
    (global_mean,) = df.select(F.zeroifnull(F.avg(target))).first()
    group_keys = {
        f"group_{i}": F.struct(*columns) for i, columns in enumerate(groupings)
    }
    encoded_df = folds_df = df.withColumn(
        "fold", F.pmod(F.hash(entity_cols[0]), _NUM_FOLDS)
    )
    for group_col, key in group_keys.items():
        # Add each join key just before its join to keep it out of earlier shuffles.
        effects = _out_of_fold_effects(
            folds_df.withColumn(group_col, key), group_col, target, global_mean
        )
        encoded_df = join_lookup(
            encoded_df.withColumn(group_col, key), effects, [group_col, "fold"]
        ).drop(group_col)
    features = [
        agg_fn(f"{group_col}_effect")
        for group_col in group_keys
        for agg_fn in (F.avg, F.max)
    ]
    for measure in measures:
        features += [F.zeroifnull(signed_log(measure)), measure.isNull().cast("int")]
    feature_array = F.array(*features).cast("array<double>")
    return encoded_df.groupBy(*entity_cols).agg(feature_array.alias("features"))


def _out_of_fold_effects(
    folds_df: DataFrame, group_col: str, target: Column, global_mean: float
) -> DataFrame:
    """Compute smoothed out-of-fold group effects. Each window partition has one row per fold."""
    fold_stats = folds_df.groupBy(group_col, "fold").agg(
        F.zeroifnull(F.sum(target)).alias("total"), F.count(target).alias("known")
    )
    oof_sum, oof_count = (
        F.sum(name).over(Window.partitionBy(group_col)) - F.col(name)
        for name in ("total", "known")
    )
    effect = (oof_sum - oof_count * global_mean) / (oof_count + _SHRINKAGE)
    return fold_stats.select(
        group_col, "fold", F.round(effect, 9).alias(f"{group_col}_effect")
    )
