"""Read and write CSV exports: UTF-8, comma-delimited, with a header and quotes escaped by doubling.

Records may end with LF or CRLF. A wrong field count never fails a read: the row gets an error type
in ``flaw`` and the raw record in ``record_text``. 'short' records are padded with nulls. Records
that are 'overlong', or 'unreadable' in a typed column, are rejected for the caller to quarantine.

Fields may contain line breaks, so each file is read by a single task. Deliver a large export as a
directory of many files, or declare that it has one record per line to make its files splittable.
"""

import csv
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import timestamp_ntz_literal
from tallyhouse.operators.joins import join_lookup, union_all
from tallyhouse.session import from_records, written
from tallyhouse.sources.files import FileSystem
from tallyhouse.sources.raw import Source, normalise_missing_values
from tallyhouse.sources.schemas import TEXT_COLUMNS, to_ddl, column_types

PARSE_ERROR_COLUMNS = ("flaw", "record_text")

GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "THREE"}
"""Writer options for compressed exports. Reading them requires no extra options."""

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_CSV_READ_OPTIONS = {
    **_CSV_OPTIONS,
    # Validate every header and field count against the schema, whichever columns are selected.
    "enforceSchema": False,
    "columnPruning": False,
    "columnNameOfCorruptRecord": "record_text",
}
_MAX_HEADER_LENGTH = 4096
_QUOTED_FIELD = r'(?<![^,])"[^"]*+(?:""[^"]*+)*+"'


class ExportError(ValueError):
    """Raised when an export is missing or its header does not match the table schema."""


def csv_source(
    spark: SparkSession,
    folder: str,
    file_names: Mapping[str, str] | None = None,
    one_line_tables: Collection[str] = (),
) -> Source:
    """Return a source that reads ``<folder>/<table>.csv``, or the name given in ``file_names``."""

    def read(table: str) -> DataFrame:
        file_name = (file_names or {}).get(table, f"{table}.csv")
        return read_export(
            spark, f"{folder}/{file_name}", table, table in one_line_tables
        )

    return read


def csv_stream_source(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> Source:
    """Return a source that streams files in ``write_export`` format from ``<folder>/<table>``.

    ``landed_at`` is the file's modification time in UTC. Streaming reads detect the line separator
    while parsing, so it is also converted to LF inside fields.
    """

    def read(table: str) -> DataFrame:
        header = _output_columns(table)
        reader = spark.readStream.schema(_schema(table, header)).options(
            **_CSV_READ_OPTIONS
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        df = reader.csv(f"{folder}/{table}", multiLine=True, recursiveFileLookup=True)
        mtime_micros = F.unix_micros("_metadata.file_modification_time")
        landed_at = F.timestamp_add(
            "microsecond", mtime_micros, timestamp_ntz_literal(date(1970, 1, 1))
        )
        return _conform_to_schema(df.withColumn("landed_at", landed_at), table, header)

    return read


def read_export(
    spark: SparkSession, path: str, table: str, one_line: bool = False
) -> DataFrame:
    """Read a CSV file, or a directory of files with the same header, preserving values verbatim.

    Columns are matched by header name. If the export has no ``row_no``, records are numbered from
    1 in file name order, and the number is copied to ``record_no`` to mark it as valid for this
    delivery only. Set ``one_line`` only if no field contains a line break and no record starts
    with a byte order mark.
    """
    fs = FileSystem(spark, path)
    files = fs.data_files(path)
    if not files:
        raise ExportError(f"No export of {table} at {path}")
    header = _parse_header(fs.read(min(files), _MAX_HEADER_LENGTH))[0]
    files_by_sep = defaultdict(list)
    for file in files:
        files_by_sep[_parse_header(fs.read(file, _MAX_HEADER_LENGTH))[1]].append(file)
    reader = spark.read.schema(_schema(table, header)).options(**_CSV_READ_OPTIONS)
    # An explicit lineSep stops the parser from normalising line breaks inside quoted fields.
    dfs = [
        reader.csv(
            paths if len(files_by_sep) > 1 else path,
            lineSep=line_sep,
            multiLine=not one_line,
        )
        for line_sep, paths in files_by_sep.items()
    ]
    if "row_no" in header:
        return _conform_to_schema(union_all(dfs), table, header)
    return _conform_to_schema(_with_row_no(dfs), table, header).withColumn(
        "record_no", F.col("row_no")
    )


def write_export(
    df: DataFrame, path: str, table: str, compressed: bool = False, append: bool = False
) -> None:
    """Write all of a table's columns except ``landed_at`` to a new directory of CSV files.

    With ``append``, the directory may already exist and the files are added to it.
    """
    options = _CSV_OPTIONS | GZIP_OPTIONS if compressed else _CSV_OPTIONS
    writer = df.select(*_output_columns(table)).write.options(**options)
    writer.csv(path, mode="append" if append else "error")


def with_parse_error_columns(df: DataFrame) -> DataFrame:
    """Add any missing ``PARSE_ERROR_COLUMNS`` as nulls. Only CSV sources populate them."""
    missing_columns = [name for name in PARSE_ERROR_COLUMNS if name not in df.columns]
    return df.withColumns(dict.fromkeys(missing_columns, F.lit(None).cast("string")))


def is_rejected() -> Column:
    """Return a predicate for unusable records: those with any parse error other than 'short'."""
    return F.isnotnull("flaw") & (F.col("flaw") != "short")


def _output_columns(table: str) -> list[str]:
    return [name for name in column_types(table) if name != "landed_at"]


def _parse_header(leading_bytes: bytes) -> tuple[list[str], str]:
    """Return the column names and line separator from a file's first line."""
    line = leading_bytes.partition(b"\n")[0].decode("utf-8-sig", errors="replace")
    return next(csv.reader([line])), "\r\n" if line.endswith("\r") else "\n"


def _schema(table: str, header: Sequence[str]) -> str:
    types = column_types(table)
    header_errors = {
        "unknown": [name for name in header if name not in types],
        "absent": [name for name in TEXT_COLUMNS[table] if name not in header],
        "repeated": [name for name in types if header.count(name) > 1],
    }
    for error_type, names in header_errors.items():
        if names:
            raise ExportError(
                f"The header of {table} has {error_type} columns: {', '.join(names)}"
            )
    return to_ddl({name: types[name] for name in header} | {"record_text": "string"})


def _with_row_no(dfs: Sequence[DataFrame]) -> DataFrame:
    """Add a deterministic ``row_no``, independent of how records are split across files and tasks.

    Rows within an input split get consecutive IDs, so each split only needs an offset.
    """
    split_keys = ["file_name", "file_block_start"]
    read_order = F.monotonically_increasing_id().alias("read_order")
    df = union_all(
        part.select("*", *(f"_metadata.{key}" for key in split_keys)) for part in dfs
    )
    staged_df = written(df.select("*", read_order))
    split_stats = staged_df.groupBy(*split_keys).agg(F.min("read_order"), F.count("*"))
    next_row_no, offsets = 1, []
    for file, block_start, min_read_order, row_count in sorted(split_stats.collect()):
        offsets.append((file, block_start, next_row_no - min_read_order))
        next_row_no += row_count
    schema = "file_name string, file_block_start bigint, offset bigint"
    joined_df = join_lookup(
        staged_df, from_records(df.sparkSession, offsets, schema), split_keys
    )
    return joined_df.withColumn("row_no", F.col("read_order") + F.col("offset"))


def _conform_to_schema(df: DataFrame, table: str, header: Sequence[str]) -> DataFrame:
    types = column_types(table)
    missing_columns = {
        name: F.lit(None).cast(types[name]) for name in types.keys() - df.columns
    }
    field_count = (
        F.regexp_count(F.regexp_replace("record_text", _QUOTED_FIELD, ""), F.lit(","))
        + 1
    )
    has_ordering_keys = F.isnotnull("row_no")
    if "export_date" in header:
        has_ordering_keys &= F.isnotnull("export_date")
    parse_error = (
        F.when(field_count > len(header), "overlong")
        .when((field_count < len(header)) & has_ordering_keys, "short")
        .when(F.isnotnull("record_text") | ~has_ordering_keys, "unreadable")
    )
    return normalise_missing_values(
        df.withColumns({**missing_columns, "flaw": parse_error}),
        table,
        *PARSE_ERROR_COLUMNS,
    )
