"""Incremental extract of the exports into staging tables of the same names.

Orders and reviews append the rows that are newer than the table's watermark. Items and payments
have no event time and are staged with their parent order. The other five tables are fully refreshed.

Staged rows and their log records are committed atomically, so after a crash a row is either staged
and covered by the watermark, or neither. Short CSV records are padded with nulls and flagged in
``flaw``. Rejected records are written intact to ``<table>_quarantine``. The log counts both kinds.
"""

import logging
from collections.abc import Collection
from dataclasses import dataclass, field
from datetime import date, datetime, time, timedelta
from enum import Enum

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import timestamp_ntz_literal
from tallyhouse.functions.text import as_time
from tallyhouse.market import EXPORT_DATE
from tallyhouse.operators.joins import join_lookup, union_all
from tallyhouse.operators.sieve import (
    only_matching,
    only_most,
    build_bloom_filter,
    split_by_bloom_filter,
    bloom_anti_join_high_overlap,
)
from tallyhouse.plans import control
from tallyhouse.plans.control import (
    EARLIER_LOAD_DATE,
    EPOCH,
    LogRecord,
    ExtractProgress,
    LineageStep,
)
from tallyhouse.session import run_in_parallel, written
from tallyhouse.sources.exports import csv_source, is_rejected, with_parse_error_columns
from tallyhouse.sources.raw import Source, parquet_source
from tallyhouse.sources.schemas import EXPORT_COLUMNS
from tallyhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

EVENT_TIME_COLUMNS = {
    "raw_orders": "order_purchase_timestamp",
    "raw_reviews": "review_creation_date",
}
CHILD_TABLES = ("raw_order_items", "raw_payments")
APPENDED_TABLES = (*EVENT_TIME_COLUMNS, *CHILD_TABLES)

RECORDS_PER_LOAD = 2**40
"""Rows exported without ``row_no`` are assigned ``log_id * RECORDS_PER_LOAD + record_no``."""


class Scope(Enum):
    """How far back an extract looks.

    The wider scopes identify already staged rows by ``row_no``, or by value if the export has none.
    """

    NEW = "new"
    """Rows newer than the watermarks, and the items and payments of those orders."""
    LATE_CHILDREN = "late-children"
    """Also late-arriving items and payments whose order is already staged."""
    BACKFILL = "backfill"
    """Also late-arriving orders and reviews at or before the watermark."""


class ExtractError(RuntimeError):
    """A table could not be extracted. The failure is in the run log, and a rerun is safe."""


def extract_exports(
    spark: SparkSession,
    input_folder: str,
    warehouse_folder: str,
    run_date: date,
    scope: Scope = Scope.NEW,
) -> list[LogRecord]:
    """Extract the nine CSV exports in ``input_folder`` and return the new log records."""
    warehouse = Warehouse(spark, warehouse_folder)
    return extract(warehouse, csv_source(spark, input_folder), run_date, scope=scope)


def extract(
    warehouse: Warehouse,
    source: Source,
    run_date: date,
    tables: Collection[str] = tuple(EXPORT_COLUMNS),
    scope: Scope = Scope.NEW,
) -> list[LogRecord]:
    """Stage ``tables`` from ``source``, log each of them, and return the new log records.

    Tables are read in parallel, but results are applied in ``EXPORT_COLUMNS`` order: tables before
    the first failure are committed, the failure is logged and raised as ``ExtractError``, and later
    tables are rolled back.
    """
    tables = [table for table in EXPORT_COLUMNS if table in tables]
    run = _ExtractRun(
        warehouse, source, run_date, scope, tables, control.read_progress(warehouse)
    )
    parent_tables = [table for table in tables if table not in CHILD_TABLES]
    child_tables = [table for table in tables if table in CHILD_TABLES]
    with warehouse.transaction():
        records = run_in_parallel(warehouse.spark, run.attempt, parent_tables)
        if not run.errors:
            records += run_in_parallel(warehouse.spark, run.attempt, child_tables)
        failed_table = next((table for table in tables if table in run.errors), None)
        if failed_table:
            records = records[: tables.index(failed_table) + 1]
            for table in tables[tables.index(failed_table) :]:
                warehouse.revert(table)
                warehouse.revert(quarantine_table_name(table))
        steps = [
            _lineage_step(record)
            for record in records
            if record.table_name != failed_table
        ]
        control.append_log(warehouse, records)
        control.append_lineage(warehouse, steps, run_date)
    if failed_table:
        error = run.errors[failed_table]
        raise ExtractError(f"Extracting {failed_table} failed: {error}") from error
    return records


def stage_full_export(warehouse: Warehouse, source: Source, table: str) -> None:
    """Overwrite one staging table with its full export, bypassing the run log.

    Intended for inspecting an export in a separate warehouse; it does not advance any watermark.
    """
    with warehouse.transaction():
        warehouse.replace(
            table,
            source(table).withColumn("loaded_at", timestamp_ntz_literal(control.now())),
        )


def quarantine_table_name(table: str) -> str:
    """Return the name of an export's quarantine table, which is created on the first rejection."""
    return f"{table}_quarantine"


@dataclass
class _ExtractRun:
    """A single extract run. Appended rows are stored as a batch identified by their ``log_id``."""

    warehouse: Warehouse
    source: Source
    run_date: date
    scope: Scope
    tables: list[str]
    progress: ExtractProgress
    started_at: datetime = field(default_factory=control.now)
    errors: dict[str, Exception] = field(default_factory=dict)

    def attempt(self, table: str) -> LogRecord:
        """Stage one table and return a log record of its success or failure."""
        log_id = self.progress.last_log_id + self.tables.index(table) + 1
        try:
            stats = self._stage(table, log_id)
        except Exception as error:
            log.error("Could not stage %s: %s", table, error)
            self.errors[table] = error
            self.warehouse.revert(table)
            stats = {"rows": 0, "padded": 0, "refused": 0}
        finished_at = control.now()
        return LogRecord(
            log_id=log_id,
            table_name=table,
            last_loaded_at=stats.get("watermark", finished_at),
            rows_loaded=stats["rows"],
            status="failed" if table in self.errors else "success",
            run_started_at=self.started_at,
            run_finished_at=finished_at,
            error_message=str(self.errors[table]) if table in self.errors else None,
            run_no=self.progress.last_run_no + 1,
            rows_staged=self.warehouse.row_count(table),
            rows_padded=stats["padded"],
            rows_quarantined=stats["refused"],
        )

    def _stage(self, table: str, log_id: int) -> dict:
        """Stage one table, quarantine its rejected records and return the write metrics.

        Rejected records are first written with the valid ones, so a clean export needs no extra
        pass. An export without row numbers was already materialized to number it, so it is split
        before the write.
        """
        rows = source_df = self._stamped(self.source(table), log_id)
        metrics = {
            "padded": F.count_if(F.col("flaw") == "short"),
            "refused": F.count_if(is_rejected()),
        }
        if table in CHILD_TABLES:
            rows = self._new_children(table, rows)
        elif table in EVENT_TIME_COLUMNS:
            event_time = F.when(~is_rejected(), as_time(EVENT_TIME_COLUMNS[table]))
            lower_bound = watermark = timestamp_ntz_literal(
                self.progress.watermarks.get(table, EPOCH)
            )
            if self.scope is Scope.BACKFILL:
                rows = self._not_staged(table, rows)
                lower_bound = timestamp_ntz_literal(EPOCH)
            rows = rows.filter(is_rejected() | (event_time > lower_bound))
            metrics["watermark"] = F.greatest(F.max(event_time), watermark)
        if "record_no" in rows.columns:
            accepted_df = rows.filter(~is_rejected()).drop("record_no")
            stats = self._write(table, accepted_df, log_id, **metrics)
            rejected_df = source_df.filter(is_rejected()).select(*accepted_df.columns)
            return (
                stats
                if rejected_df.isEmpty()
                else stats | self._quarantine(table, rejected_df)
            )
        stats = self._write(table, rows, log_id, **metrics)
        return stats | self._set_aside(table, log_id) if stats["refused"] else stats

    def _stamped(self, rows: DataFrame, log_id: int) -> DataFrame:
        """Add load metadata. A null ``landed_at`` defaults to one second before the run date."""
        default_landed_at = datetime.combine(self.run_date, time.min) - timedelta(
            seconds=1
        )
        metadata_columns = {
            "landed_at": F.coalesce(
                "landed_at", timestamp_ntz_literal(default_landed_at)
            ),
            "loaded_at": timestamp_ntz_literal(self.started_at),
        }
        if "record_no" in rows.columns:
            metadata_columns["row_no"] = F.col("record_no") + log_id * RECORDS_PER_LOAD
        return with_parse_error_columns(rows).withColumns(metadata_columns)

    def _write(
        self, table: str, rows: DataFrame, log_id: int, **metrics: Column
    ) -> dict:
        if table in APPENDED_TABLES:
            return self.warehouse.append(table, rows, batch=log_id, **metrics)
        return self.warehouse.replace(table, rows, **metrics)

    def _set_aside(self, table: str, log_id: int) -> dict:
        """Move a load's rejected records from staging to the quarantine table."""
        loaded_df = self.warehouse.read(
            table, [log_id] if table in APPENDED_TABLES else None
        )
        self.warehouse.revert(table)
        stats = self._write(table, loaded_df.filter(~is_rejected()), log_id)
        return stats | self._quarantine(table, loaded_df.filter(is_rejected()))

    def _quarantine(self, table: str, rejected_df: DataFrame) -> dict:
        """Append rejected records to the quarantine table, skipping those already in it."""
        record_no = F.col("row_no") % RECORDS_PER_LOAD
        quarantine_table = quarantine_table_name(table)
        dedup_key = F.struct(record_no, "record_text", *EXPORT_COLUMNS[table]).alias(
            "sighting"
        )
        if quarantine_table in self.warehouse:
            existing_df = self.warehouse.read(quarantine_table).select(dedup_key)
            rejected_df = (
                rejected_df.select("*", dedup_key)
                .join(existing_df, "sighting", "anti")
                .drop("sighting")
            )
        return {"refused": self.warehouse.append(quarantine_table, rejected_df)["rows"]}

    def _new_children(self, table: str, rows: DataFrame) -> DataFrame:
        batches = all_batches = self.warehouse.partitions("raw_orders")
        last_success = self.progress.last_success.get(table)
        include_late_rows = self.scope is not Scope.NEW and table in self.warehouse
        if include_late_rows:
            rows = written(self._not_staged(table, rows))
        elif self.scope is Scope.NEW and last_success is not None:
            # Include orders from failed runs since the last success; their children are pending.
            batches = [batch for batch in batches if batch > last_success]
        if not batches:
            return rows.filter(is_rejected())
        orders_df = self.warehouse.read("raw_orders", batches)
        if include_late_rows:
            # Few staged orders have pending child rows, so prefilter to avoid shuffling the rest.
            orders_df, _ = split_by_bloom_filter(
                orders_df, build_bloom_filter(rows, ["order_id"]), ["order_id"]
            )
        semi_join = only_most if batches == all_batches else only_matching
        return semi_join(rows, orders_df, "order_id", also=is_rejected())

    def _not_staged(self, table: str, rows: DataFrame) -> DataFrame:
        if table not in self.warehouse:
            return rows
        if "record_no" in rows.columns:
            return _subtract_staged_rows(
                rows, self.warehouse.read(table), EXPORT_COLUMNS[table]
            )
        return bloom_anti_join_high_overlap(rows, self.warehouse.read(table), "row_no")


def _subtract_staged_rows(
    rows: DataFrame, staged_df: DataFrame, columns: Collection[str]
) -> DataFrame:
    """Subtract staged rows by value, like ``EXCEPT ALL``, dropping the earliest duplicates first."""
    row_hash = F.sha2(
        F.to_json(F.struct(*columns, is_rejected().alias("refused"))), 256
    )
    hashed_df = rows.withColumn("content", row_hash)
    source_counts_df = hashed_df.groupBy("content").agg(F.count("*").alias("sent"))
    staged_counts_df = staged_df.groupBy(row_hash.alias("content")).agg(
        F.count("*").alias("known")
    )
    joined_df = join_lookup(
        hashed_df, source_counts_df.join(staged_counts_df, "content"), "content"
    )
    copy_no = F.row_number().over(Window.partitionBy("content").orderBy("row_no"))
    new_duplicates_df = (
        joined_df.filter("sent > known")
        .withColumn("copy_no", copy_no)
        .filter("copy_no > known")
    )
    return union_all([joined_df.filter("known IS NULL"), new_duplicates_df]).select(
        *rows.columns
    )


def _lineage_step(record: LogRecord) -> LineageStep:
    table = record.table_name
    return LineageStep(
        "extract", (f"{table}.csv",), table, record.rows_loaded, record.rows_staged
    )


def read_staged_batch(warehouse: Warehouse, record: LogRecord) -> DataFrame:
    """Return ``table_name``, ``row_no`` and ``order_id`` for the rows appended by a logged load."""
    batch_df = warehouse.read(record.table_name, [record.log_id])
    return batch_df.select(
        F.lit(record.table_name).alias("table_name"), "row_no", "order_id"
    )


def extract_from_logged_watermarks(spark: SparkSession, folder: str) -> DataFrame:
    """Resume from an existing run log and return the newly staged rows with their new watermarks."""
    source = parquet_source(spark, folder)
    warehouse = Warehouse.scratch(spark)
    control.import_log(warehouse, source(control.RUN_LOG_TABLE))
    batch_dfs = []
    for record in extract(warehouse, source, EXPORT_DATE, APPENDED_TABLES):
        batch_df = read_staged_batch(warehouse, record)
        if record.table_name in EVENT_TIME_COLUMNS:
            batch_df = batch_df.withColumn(
                "new_watermark", timestamp_ntz_literal(record.last_loaded_at)
            )
        batch_dfs.append(batch_df)
    return union_all(batch_dfs)


def extract_late_children(
    spark: SparkSession, folder: str, first_run_date: date = EARLIER_LOAD_DATE
) -> DataFrame:
    """Return the items and payments staged by a second extract that includes late arrivals.

    ``recovered`` flags rows that would have been missed by matching only newly staged orders.
    """
    tables = ("raw_orders", *CHILD_TABLES)
    orders_df, *child_dfs = _run_second_extract(
        spark, folder, first_run_date, tables, Scope.LATE_CHILDREN
    )
    joined_df = join_lookup(
        union_all(child_dfs), orders_df.groupBy("order_id").count(), "order_id"
    )
    return joined_df.withColumn("recovered", F.isnull("count")).drop("count")


def extract_backfill(
    spark: SparkSession, folder: str, first_run_date: date = EARLIER_LOAD_DATE
) -> DataFrame:
    """Return the rows staged by a backfill after a regular first extract.

    Afterwards, staging holds the same rows as it would after a single full extract.
    """
    return union_all(
        _run_second_extract(
            spark, folder, first_run_date, APPENDED_TABLES, Scope.BACKFILL
        )
    )


def _run_second_extract(
    spark: SparkSession,
    folder: str,
    first_run_date: date,
    tables: Collection[str],
    scope: Scope,
) -> list[DataFrame]:
    """Extract as of ``first_run_date``, then from all rows, and return each table's second batch."""
    warehouse = Warehouse.scratch(spark)
    extract(
        warehouse,
        parquet_source(spark, folder, as_of=first_run_date),
        first_run_date,
        tables,
    )
    records = extract(
        warehouse, parquet_source(spark, folder), EXPORT_DATE, tables, scope
    )
    return [read_staged_batch(warehouse, record) for record in records]
