"""Warehouse storage: Parquet tables with atomic multi-table commits.

Parquet has no transactions, so nothing is overwritten. Every write goes to a new folder,
``<table>/write=<id>``, and a small versioned catalog file lists the folders that make up each
table. Creating the next catalog file commits all writes since the previous one. A job that fails
before committing leaves only orphaned folders, which are invisible to readers.
"""

import json
import logging
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import alias_columns
from tallyhouse.session import (
    PARQUET_CODEC,
    from_records,
    new_scratch_path,
    enable_skew_join,
)
from tallyhouse.sources.files import FileSystem
from tallyhouse.sources.schemas import to_ddl

log = logging.getLogger(__name__)


class MissingTableError(LookupError):
    """Raised when a table is read before the job that writes it has run."""


@dataclass(frozen=True)
class _Entry:
    """A table's catalog entry. ``folders`` maps each data folder to its partition value."""

    columns: dict[str, str]
    partition_by: str | None
    folders: dict[str, int | None]
    rows: int | None

    def followed_by(
        self, new_entry: "_Entry", dropped_partitions: Collection[int] = ()
    ) -> "_Entry":
        if (self.columns, self.partition_by) != (
            new_entry.columns,
            new_entry.partition_by,
        ):
            raise ValueError(
                f"Cannot add rows of {new_entry.columns} to a table of {self.columns}"
            )
        retained = {
            path: part
            for path, part in self.folders.items()
            if part not in dropped_partitions
        }
        is_count_known = self.rows is not None and retained == self.folders
        row_count = self.rows + new_entry.rows if is_count_known else None
        return _Entry(
            self.columns, self.partition_by, retained | new_entry.folders, row_count
        )


def repartition_for_write(
    rows: DataFrame, partition_by: str | None = None
) -> DataFrame:
    """Rebalance so small partitions are written as one file and large ones split across tasks."""
    return (
        rows.hint("rebalance", partition_by) if partition_by else rows.hint("rebalance")
    )


class Warehouse:
    """A consistent snapshot of the tables in ``folder``, plus this instance's uncommitted writes.

    Only one writer is supported; a concurrent writer's transaction fails with ``FileExistsError``.
    ``version`` opens an earlier snapshot. ``state`` holds small JSON values, such as a stream's
    last batch ID, that are committed along with the tables.

    Every write returns metrics observed during the write: the number of ``rows`` written, their
    ``partitions`` if the table is partitioned, and the aggregates passed in ``metrics``.
    """

    def __init__(self, spark: SparkSession, folder: str, version: int | None = None):
        enable_skew_join(spark)
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._files = FileSystem(spark, self.folder)
        self.version = self._latest_version() if version is None else version
        self.state: dict = {}
        self._tables: dict[str, _Entry] = {}
        if self.version:
            catalog = json.loads(self._files.read(self._catalog_path(self.version)))
            self.state = catalog["state"]
            self._tables = {
                name: _Entry(**entry) for name, entry in catalog["tables"].items()
            }
        self._published_tables = dict(self._tables)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in shared scratch storage, for ad hoc loads and trial runs."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def tables(self) -> list[str]:
        """Return the names of all tables."""
        return sorted(self._tables)

    def partitions(self, table: str) -> list[int]:
        """Return the table's non-empty partitions or batches."""
        return sorted(set(self._entry(table).folders.values()) - {None})

    def read(self, table: str, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the table, optionally pruned to the given partitions or batches."""
        entry = self._entry(table)
        paths = [
            f"{self.folder}/{table}/{path}"
            for path, partition in entry.folders.items()
            if partitions is None or partition in partitions
        ]
        if not paths:
            return from_records(self.spark, [], to_ddl(entry.columns))
        reader = self.spark.read.schema(to_ddl(entry.columns | {"write": "string"}))
        df = reader.option("basePath", f"{self.folder}/{table}").parquet(*paths)
        return df.select(*entry.columns)

    def register_views(self) -> None:
        """Register each table's current snapshot as a temporary view of the same name."""
        for table in self._tables:
            self.read(table).createOrReplaceTempView(table)

    def row_count(self, table: str) -> int:
        """Return the table's row count, or 0 if the table does not exist."""
        cached_count = self._tables[table].rows if table in self else 0
        return self.read(table).count() if cached_count is None else cached_count

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit the block's writes atomically on exit, or roll them back if it raises."""
        initial_state = dict(self.state)
        try:
            yield
            if (self._tables, self.state) != (self._published_tables, initial_state):
                self._publish()
        except BaseException:
            self._tables, self.state = dict(self._published_tables), initial_state
            raise

    def replace(
        self,
        table: str,
        rows: DataFrame,
        partition_by: str | None = None,
        **metrics: Column,
    ) -> dict:
        """Overwrite the table. ``partition_by`` must name a non-null integer or boolean column."""
        self._tables[table], write_metrics = self._write(
            table, rows, metrics, partition_by
        )
        return write_metrics

    def append(
        self,
        table: str,
        rows: DataFrame,
        partition_by: str | None = None,
        replacing: Collection[int] = (),
        batch: int | None = None,
        **metrics: Column,
    ) -> dict:
        """Drop the partitions in ``replacing`` and append ``rows``, creating the table if needed.

        For an unpartitioned table, ``batch`` tags the write with an ID that ``read`` can filter on.
        """
        entry, write_metrics = self._write(table, rows, metrics, partition_by, batch)
        if table in self:
            entry = self._tables[table].followed_by(entry, replacing)
        self._tables[table] = entry
        return write_metrics

    def revert(self, table: str) -> None:
        """Roll back one table's uncommitted writes."""
        self._tables.pop(table, None)
        if table in self._published_tables:
            self._tables[table] = self._published_tables[table]

    def compact(self, most_writes: int = 8) -> None:
        """Compact partitions that are fragmented across more than ``most_writes`` writes."""
        with self.transaction():
            for table, entry in list(self._tables.items()):
                write_counts = Counter(entry.folders.values())
                fragmented = [
                    part for part, count in write_counts.items() if count > most_writes
                ]
                if fragmented:
                    df = repartition_for_write(
                        self.read(table, fragmented), entry.partition_by
                    )
                    self.append(table, df, entry.partition_by, replacing=fragmented)

    def unused_folders(self) -> list[str]:
        """Return the write folders not referenced by this version, for retention cleanup."""
        referenced = {
            (table, path.partition("/")[0])
            for table, entry in self._tables.items()
            for path in entry.folders
        }
        write_paths = self._files.matching(f"{self.folder}/*/write=*")
        return [
            path
            for path in write_paths
            if tuple(path.split("/")[-2:]) not in referenced
        ]

    def _entry(self, table: str) -> _Entry:
        if table not in self:
            raise MissingTableError(
                f"The warehouse in {self.folder} has no table {table}"
            )
        return self._tables[table]

    def _write(
        self,
        table: str,
        rows: DataFrame,
        metrics: dict[str, Column],
        partition_by: str | None,
        batch: int | None = None,
    ) -> tuple[_Entry, dict]:
        write_folder = f"write={uuid.uuid4().hex}"
        metrics = {"rows": F.count("*"), **metrics}
        if partition_by:
            metrics["partitions"] = F.collect_set(partition_by)
        # Observing in the write stage counts each row once, even if tasks are retried.
        observation = Observation()
        observed_df = rows.observe(observation, *alias_columns(metrics))
        path = f"{self.folder}/{table}/{write_folder}"
        observed_df.write.parquet(
            path, partitionBy=partition_by, compression=PARQUET_CODEC
        )
        write_metrics = observation.get
        log.info("Wrote %d rows to %s", write_metrics["rows"], table)
        if partition_by:
            partitions = write_metrics["partitions"]
            folders = {
                f"{write_folder}/{partition_by}={json.dumps(part)}": part
                for part in partitions
            }
        else:
            folders = {write_folder: batch} if write_metrics["rows"] else {}
        return (
            _Entry(dict(rows.dtypes), partition_by, folders, write_metrics["rows"]),
            write_metrics,
        )

    def _publish(self) -> None:
        content = json.dumps(
            {"tables": self._tables, "state": self.state}, default=asdict
        )
        self._files.create(self._catalog_path(self.version + 1), content.encode())
        self._published_tables, self.version = dict(self._tables), self.version + 1
        log.info("Published version %d of %s", self.version, self.folder)

    def _catalog_path(self, version: int) -> str:
        return f"{self.folder}/_catalog/{version:010d}.json"

    def _latest_version(self) -> int:
        """Binary search for the latest version. Versions have no gaps, so no listing is needed."""

        def is_missing(version: int) -> bool:
            return not self._files.exists(self._catalog_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)
