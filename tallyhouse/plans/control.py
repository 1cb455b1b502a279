"""Warehouse control tables: the extract run log and table-level lineage."""

from collections.abc import Sequence
from datetime import UTC, date, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import timestamp_ntz_literal
from tallyhouse.market import open_market
from tallyhouse.operators.joins import join_lookup
from tallyhouse.session import from_records
from tallyhouse.sources.warehouse import Warehouse

RUN_LOG_TABLE = "load_log"
LINEAGE_TABLE = "lineage"

EPOCH = datetime(1970, 1, 1)
"""The watermark of a table that has never been extracted."""

EARLIER_LOAD_DATE = date(2019, 10, 1)
"""The default date of the first load for jobs that replay two loads from the same raw tables."""

_LOG_SCHEMA = (
    "log_id bigint, table_name string, last_loaded_at timestamp_ntz, rows_loaded bigint, "
    "status string, run_started_at timestamp_ntz, run_finished_at timestamp_ntz, "
    "error_message string, run_no int, rows_staged bigint, rows_padded bigint, "
    "rows_quarantined bigint"
)
_LINEAGE_SCHEMA = (
    "source_table string, target_table string, rows_in bigint, rows_out bigint, stage string, "
    "run_date date, run_at timestamp_ntz"
)


class LogRecord(NamedTuple):
    """The run log entry for one table in one extract.

    ``last_loaded_at`` is the table's watermark, or the finish time if there is none.
    """

    log_id: int
    table_name: str
    last_loaded_at: datetime
    rows_loaded: int
    status: str
    run_started_at: datetime
    run_finished_at: datetime
    error_message: str | None
    run_no: int
    rows_staged: int
    rows_padded: int
    rows_quarantined: int


class ExtractProgress(NamedTuple):
    """State from previous extracts, including each table's watermark and last successful log ID."""

    watermarks: dict[str, datetime]
    last_success: dict[str, int | None]
    last_log_id: int
    last_run_no: int


class LineageStep(NamedTuple):
    """Lineage for one table written by one stage. ``rows_in`` is the total across all sources."""

    stage: str
    sources: tuple[str, ...]
    target: str
    rows_in: int
    rows_out: int


def now() -> datetime:
    """Return the current UTC time as a naive datetime, like all warehouse timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def read_progress(warehouse: Warehouse) -> ExtractProgress:
    """Read each table's extract progress from the run log. Failures do not advance watermarks."""
    summary_rows = []
    if RUN_LOG_TABLE in warehouse:
        aggregations = (
            _watermark(),
            F.max(_if_successful("log_id")).alias("last_success"),
            F.max("log_id").alias("log_id"),
            F.zeroifnull(F.max("run_no")).alias("run_no"),
        )
        summary_rows = (
            warehouse.read(RUN_LOG_TABLE)
            .groupBy("table_name")
            .agg(*aggregations)
            .collect()
        )
    return ExtractProgress(
        watermarks={row.table_name: row.watermark for row in summary_rows},
        last_success={row.table_name: row.last_success for row in summary_rows},
        last_log_id=max((row.log_id for row in summary_rows), default=0),
        last_run_no=max((row.run_no for row in summary_rows), default=0),
    )


def append_log(warehouse: Warehouse, records: Sequence[LogRecord]) -> None:
    """Append an extract's records to the run log."""
    warehouse.append(RUN_LOG_TABLE, from_records(warehouse.spark, records, _LOG_SCHEMA))


def import_log(warehouse: Warehouse, log_df: DataFrame) -> None:
    """Replace the run log with another system's, so that extracts resume from its watermarks."""
    empty_log_df = from_records(warehouse.spark, [], _LOG_SCHEMA)
    with warehouse.transaction():
        warehouse.replace(
            RUN_LOG_TABLE, empty_log_df.unionByName(log_df, allowMissingColumns=True)
        )


def append_lineage(
    warehouse: Warehouse, steps: Sequence[LineageStep], run_date: date
) -> None:
    """Append one lineage row per source-target pair. Generated tables use '-' as their source."""
    run_at = now()
    records = [
        (source, step.target, step.rows_in, step.rows_out, step.stage, run_date, run_at)
        for step in steps
        for source in step.sources or ("-",)
    ]
    warehouse.append(
        LINEAGE_TABLE, from_records(warehouse.spark, records, _LINEAGE_SCHEMA)
    )


def load_log_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return each table's extract health: watermark, failure counts and latest run status."""
    log_df = open_market(spark, folder).raw(RUN_LOG_TABLE)
    last_success_df = log_df.groupBy("table_name").agg(
        F.max(_if_successful("log_id")).alias("last_success")
    )
    is_after_last_success = F.isnull("last_success") | (
        F.col("log_id") > F.col("last_success")
    )
    return (
        join_lookup(log_df, last_success_df, "table_name")
        .groupBy("table_name")
        .agg(
            _watermark(),
            F.count("*").alias("runs"),
            (F.count("*") - F.count(_if_successful("status"))).alias("failed_runs"),
            F.zeroifnull(F.sum(_if_successful("rows_loaded"))).alias("rows_loaded"),
            F.max_by("status", "log_id").alias("last_status"),
            F.max_by("error_message", "log_id").alias("last_error"),
            F.count_if(is_after_last_success).alias("failures_since_success"),
        )
    )


def _if_successful(column: str) -> Column:
    return F.when(F.col("status") == "success", F.col(column))


def _watermark() -> Column:
    latest = F.max(_if_successful("last_loaded_at"))
    return F.coalesce(latest, timestamp_ntz_literal(EPOCH)).alias("watermark")
