"""Measures shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName

MONEY_TYPE = "decimal(18, 2)"
EARTH_RADIUS_KM = 6371


def total(amount: ColumnOrName) -> Column:
    """Return the exact sum of a group's non-null amounts, or 0 if there are none."""
    return F.zeroifnull(F.sum(amount)).cast(MONEY_TYPE)


def rounded_ratio(numerator: Column, denominator: ColumnOrName, scale: int) -> Column:
    """Divide two integers, using decimal arithmetic to round half away from zero."""
    ratio = F.try_divide(numerator.cast("decimal(19, 0)"), denominator)
    return ratio.cast(f"decimal(18, {scale})")


def rounded_mean(value: ColumnOrName, scale: int) -> Column:
    """Return the mean of non-null integers, rounded exactly to ``scale`` decimal places."""
    return rounded_ratio(F.sum(value), F.count(value), scale)


def true_fraction(flag: ColumnOrName) -> Column:
    """Return the fraction of non-null flags that are true, or null if all flags are null."""
    return F.try_divide(F.count_if(flag), F.count(flag))


def most_frequent(value_col: str, count_col: str) -> Column:
    """Return the non-null mode from pre-aggregated counts, breaking ties by smallest value.

    Spark's ``mode`` would hold all of a group's distinct values in one task's memory.
    """
    sort_key = F.struct(-F.col(count_col), value_col)
    return F.min(F.when(F.isnotnull(value_col), sort_key))[value_col]


def signed_log(value: Column) -> Column:
    """Apply a sign-preserving log transform that also handles zero and negative values."""
    return F.signum(value) * F.log1p(F.abs(value))


def great_circle_km(
    lat_a: ColumnOrName, lng_a: ColumnOrName, lat_b: ColumnOrName, lng_b: ColumnOrName
) -> Column:
    """Return the haversine distance between coordinates in degrees, or null if any is null."""
    lat_a, lng_a, lat_b, lng_b = map(F.radians, (lat_a, lng_a, lat_b, lng_b))
    sin_half_dlat = F.sin((lat_b - lat_a) / 2)
    sin_half_dlng = F.sin((lng_b - lng_a) / 2)
    haversine = sin_half_dlat**2 + F.cos(lat_a) * F.cos(lat_b) * sin_half_dlng**2
    # For antipodal points, floating-point error can push the sum above 1, where asin returns NaN.
    return F.nanvl(F.asin(F.sqrt(haversine)), F.pi() / 2) * (2 * EARTH_RADIUS_KM)
