"""Helpers for running Python with bounded memory and accessing files on executors."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.session import new_scratch_path
from tallyhouse.sources.files import FileSystem

Rows = Iterable[tuple]

_ROWS_PER_READ = 256
_VALUES_PER_WRITE = 1 << 20
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE_ARCHIVE = "tallyhouse-tasks.zip"


def map_rows(df: DataFrame, func: Callable[[Rows], Rows], schema: str) -> DataFrame:
    """Stream each partition through ``func``, which takes and yields tuples.

    Data is transferred in Arrow batches of a few megabytes, unless the session configures another
    size. Array columns are passed as numpy arrays, so they must be numeric and contain no nulls.
    """
    spark = df.sparkSession
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "2m")
    _ship_package(spark)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _rows_to_batches(func(_batches_to_rows(batches)), arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def repartition_for_parallelism(df: DataFrame) -> DataFrame:
    """Repartition small but expensive rows that Spark would otherwise process in a single task."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a path or URI to an Arrow filesystem and path. Local files are memory-mapped."""
    parts = urlsplit(path)
    if parts.scheme in ("", "file"):
        return fs.LocalFileSystem(use_mmap=True), parts.path
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def _batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for offset in range(0, batch.num_rows, _ROWS_PER_READ):
            yield from zip(
                *map(_column_to_list, batch.slice(offset, _ROWS_PER_READ).columns)
            )


def _column_to_list(column: pa.Array) -> list:
    if not pa.types.is_list(column.type):
        return column.to_pylist()
    values = column.values.to_numpy()
    return [values[start:stop] for start, stop in pairwise(column.offsets.to_numpy())]


def _rows_to_batches(rows: Rows, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    def build_batch() -> pa.RecordBatch:
        columns = [
            pa.array(values, field.type) for values, field in zip(zip(*buffer), schema)
        ]
        return pa.record_batch(columns, schema)

    buffer, size = [], 0
    for row in rows:
        buffer.append(row)
        size += sum(
            32 + len(value) if hasattr(value, "__len__") else 8 for value in row
        )
        if size >= _VALUES_PER_WRITE:
            yield build_batch()
            buffer, size = [], 0
    if buffer:
        yield build_batch()


def _ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors, unless it was already shipped as an archive."""
    package = Path(__file__).parents[1]
    context = spark.sparkContext
    if not package.is_dir() or any(
        name.endswith(_PACKAGE_ARCHIVE) for name in context.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package.rglob("*.py")):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    path = f"{new_scratch_path(spark, 'code')}/{_PACKAGE_ARCHIVE}"
    FileSystem(spark, path).create(path, buffer.getvalue())
    context.addPyFile(path)
