"""Shared test helpers for building source tables, querying DuckDB and comparing results."""

import math
import os
import shutil
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import from_records
from tallyhouse.sources.raw import Source, normalise_missing_values
from tallyhouse.sources.schemas import (
    EXPORT_COLUMNS,
    TEXT_COLUMNS,
    to_ddl,
    column_types,
)
from tallyhouse.sources.warehouse import Warehouse

TABLES = (*TEXT_COLUMNS, "load_log")

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_SPARK_NAMES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def sample_data_folder(scale: str) -> str:
    """Return the folder of the shared sample tables for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            f"Set TEST_DATA_DIR to the folder that holds the sample tables {scale}"
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def make_source_table(
    table: str, rows: Iterable[Mapping], first_row_no: int = 1
) -> pa.Table:
    """Build a source table with sequential row numbers. Omitted data columns are null."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in column_types(table).items()}
    )
    defaults = {"landed_at": datetime(2019, 1, 1), "export_date": date(2019, 1, 1)}
    records = [
        {"row_no": row_no, **defaults, **row}
        for row_no, row in enumerate(rows, first_row_no)
    ]
    return pa.Table.from_pylist(records, schema)


def make_source(spark: SparkSession, **tables: Sequence[Mapping]) -> Source:
    """Create an in-memory source. Unspecified tables are empty."""

    def read(table: str) -> DataFrame:
        arrow_table = make_source_table(table, tables.get(table, ()))
        df = spark.createDataFrame(arrow_table, to_ddl(column_types(table)))
        return normalise_missing_values(df.coalesce(1), table)

    return read


def make_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame with multiple partitions so that operators cannot rely on row order."""
    return from_records(spark, list(rows), schema).repartition(3)


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all source tables to ``folder`` as Parquet. Unspecified tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in TABLES:
        pq.write_table(
            make_source_table(table, tables.get(table, ())), folder / f"{table}.parquet"
        )
    return str(folder)


def connect_duckdb(folder: str, **overrides: str) -> duckdb.DuckDBPyConnection:
    """Open DuckDB with a view per source table. Overrides query the full table as ``given``."""
    connection = duckdb.connect()
    for table in TABLES:
        path = Path(folder) / f"{table}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        query = overrides.get(table, "FROM given")
        connection.execute(
            f"CREATE VIEW {table} AS WITH given AS (FROM '{files}') {query}"
        )
    return connection


def selections_as_of(cutoff_date: date) -> dict[str, str]:
    """Return queries that filter each export to rows that landed before ``cutoff_date``."""
    return dict.fromkeys(
        EXPORT_COLUMNS, f"FROM given WHERE landed_at < '{cutoff_date}'"
    )


def write_modified_tables(folder: str, target: Path, **overrides: str) -> str:
    """Copy the source tables to ``target``, applying any per-table override queries."""
    connection = connect_duckdb(folder, **overrides)
    target.mkdir(parents=True, exist_ok=True)
    for table in TABLES:
        connection.execute(f"COPY (FROM {table}) TO '{target / table}.parquet'")
    return str(target)


def copy_warehouse(warehouse: Warehouse, folder: Path) -> Warehouse:
    """Copy the warehouse into ``folder`` so that a test can safely modify it."""
    return Warehouse(
        warehouse.spark, shutil.copytree(warehouse.folder, folder / "copy")
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_conf = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect the DataFrame's rows as plain tuples."""
    return [tuple(row) for row in df.collect()]


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal, ignoring row order and floating-point rounding errors."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for found, wanted in zip(actual, expected, strict=False):
        assert found == wanted or all(
            map(_values_match, found, wanted)
        ), f"{found} is not {wanted}"
        assert len(found) == len(wanted)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(
    df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that the DataFrame has the same schema and rows as the DuckDB query result."""
    columns = connection.execute(f"DESCRIBE {sql}").fetchall()
    dtypes = [
        (name, _SPARK_NAMES.get(dtype.lower(), dtype.lower()))
        for name, dtype, *_ in columns
    ]
    assert df.dtypes == dtypes, f"{df.dtypes} is not {dtypes}"
    assert_same_rows(df.collect(), connection.execute(sql).fetchall())


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted


def _sort_key(row: tuple) -> list:
    return [(value is None, value) for value in row if not isinstance(value, float)]
