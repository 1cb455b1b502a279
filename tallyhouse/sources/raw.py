"""Batch and streaming readers for raw source tables stored as Parquet."""

from collections.abc import Callable
from datetime import date
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import timestamp_ntz_literal
from tallyhouse.functions.text import null_if_missing
from tallyhouse.sources.schemas import TEXT_COLUMNS, to_ddl, column_types

Source = Callable[[str], DataFrame]
"""A callable that takes a source table name and returns its DataFrame."""


def parquet_source(
    spark: SparkSession, folder: str, as_of: date | None = None
) -> Source:
    """Return a source for ``<folder>/<table>.parquet``, with an optional ``as_of`` cutoff."""

    def read(table: str) -> DataFrame:
        df = spark.read.schema(to_ddl(column_types(table))).parquet(
            f"{folder}/{table}.parquet"
        )
        return normalise_missing_values(df, table)

    return read if as_of is None else source_as_of(read, as_of)


def source_as_of(source: Source, as_of: date) -> Source:
    """Filter ``source`` to rows that landed before the start of the ``as_of`` date."""
    return lambda table: source(table).filter(
        F.col("landed_at") < timestamp_ntz_literal(as_of)
    )


def parquet_stream_source(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> Source:
    """Return a source that streams Parquet files recursively from ``<folder>/<table>``."""

    def read(table: str) -> DataFrame:
        reader = spark.readStream.schema(to_ddl(column_types(table)))
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        df = reader.parquet(f"{folder}/{table}", recursiveFileLookup=True)
        return normalise_missing_values(df, table)

    return read


def normalise_missing_values(
    df: DataFrame, table: str, *extra_columns: str
) -> DataFrame:
    """Select the declared columns, with missing-value markers as null, plus ``extra_columns``."""
    return df.select(*_declared_columns(table), *extra_columns)


@cache
def _declared_columns(table: str) -> tuple[Column, ...]:
    text_columns = TEXT_COLUMNS.get(table, ())
    return tuple(
        null_if_missing(name).alias(name) if name in text_columns else F.col(name)
        for name in column_types(table)
    )
