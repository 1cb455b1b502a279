"""Load a marketplace's CSV exports into a warehouse, check it, and report on it."""

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics.dashboard import Filters
from tallyhouse.plans.clean import clean, quarantine_rejected_rows
from tallyhouse.plans.daily import RunOptions, run_daily
from tallyhouse.plans.extract import ExtractError, Scope, extract
from tallyhouse.plans.load import LoadOptions, load
from tallyhouse.plans.marts import refresh_marts
from tallyhouse.quality.gate import MAX_LINES, MIN_LINES, QualityGateError, enforce_gate
from tallyhouse.reports import REPORTS
from tallyhouse.session import build_session
from tallyhouse.sources.exports import csv_source, csv_stream_source
from tallyhouse.sources.raw import parquet_stream_source
from tallyhouse.sources.sample import write_sample_exports
from tallyhouse.sources.schemas import EXPORT_COLUMNS
from tallyhouse.sources.warehouse import MissingTableError, Warehouse
from tallyhouse.streaming import customers, lines, orders, reviews

log = logging.getLogger(__name__)

_TYPE_PARSERS = {int: int, int | None: int, float: float, date: date.fromisoformat}
_STREAMING_JOBS = {
    job.__name__: job
    for job in (
        orders.stage_orders,
        orders.track_order_states,
        orders.flag_unpaid_orders,
        lines.maintain_fact,
        lines.maintain_daily_revenue,
        customers.maintain_customer_history,
        reviews.monitor_reviews,
    )
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a CLI command. Return exit code 1 on failure so that a scheduler can detect it."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    try:
        args.command(spark or build_session(), args)
    except (ExtractError, MissingTableError, QualityGateError) as error:
        log.error("%s", error)
        return 1
    return 0


def _sample(spark: SparkSession, given: Namespace) -> None:
    """Generate synthetic exports for trying out the other commands."""
    write_sample_exports(spark, given.exports, given.orders, given.seed)


def _run(spark: SparkSession, given: Namespace) -> None:
    """Run the full daily pipeline, or resume an interrupted run."""
    given.file_names, given.loading = dict(given.file_names), _settings_from_args(
        LoadOptions, given
    )
    options = _settings_from_args(RunOptions, given)
    result = run_daily(spark, given.exports, given.warehouse, given.date, options)
    if not result.passed:
        raise QualityGateError(result.violations)


def _extract(spark: SparkSession, given: Namespace) -> None:
    """Stage new records from the exports."""
    source = csv_source(
        spark, given.exports, dict(given.file_names), given.one_line_tables
    )
    extract(Warehouse(spark, given.warehouse), source, given.date, scope=given.scope)


def _clean(spark: SparkSession, given: Namespace) -> None:
    """Parse staged data into typed tables, deduplicated by key."""
    warehouse = Warehouse(spark, given.warehouse)
    clean(warehouse, given.date)
    if given.quarantine:
        quarantine_rejected_rows(warehouse)


def _load(spark: SparkSession, given: Namespace) -> None:
    """Merge the cleaned tables into the star schema."""
    load(
        Warehouse(spark, given.warehouse),
        given.date,
        _settings_from_args(LoadOptions, given),
    )


def _check(spark: SparkSession, given: Namespace) -> None:
    """Run the quality gate on the star schema."""
    enforce_gate(
        Warehouse(spark, given.warehouse), given.date, given.min_lines, given.max_lines
    )


def _marts(spark: SparkSession, given: Namespace) -> None:
    """Refresh the dashboard's data marts."""
    refresh_marts(Warehouse(spark, given.warehouse), sketches=given.sketches)


def _compact(spark: SparkSession, given: Namespace) -> None:
    """Compact the small files created by repeated appends."""
    Warehouse(spark, given.warehouse).compact()


def _report(spark: SparkSession, given: Namespace) -> None:
    """Show the first rows of a report, or write the full result as Parquet."""
    report = REPORTS[given.name]
    filters = _settings_from_args(Filters, given)
    report_kwargs = _parse_report_parameters(report, given.set)
    if "filters" in inspect.signature(report).parameters:
        report_kwargs["filters"] = filters
    elif filters != Filters():
        raise SystemExit(f"The report {given.name} takes no filters")
    _write_or_show(report(spark, given.warehouse, **report_kwargs), given)


def _sql(spark: SparkSession, given: Namespace) -> None:
    """Run an ad hoc Spark SQL query against the warehouse tables."""
    Warehouse(spark, given.warehouse).register_views()
    _write_or_show(spark.sql(given.query), given)


def _stream(spark: SparkSession, given: Namespace) -> None:
    """Run a streaming job that updates a table as files arrive in a folder."""
    source = (csv_stream_source if given.csv else parquet_stream_source)(
        spark, given.inbox
    )
    _STREAMING_JOBS[given.job](
        source, Warehouse(spark, given.warehouse), given.every
    ).awaitTermination()


def _parse_report_parameters(report: Callable, assignments: Sequence[str]) -> dict:
    """Parse NAME=VALUE assignments using the report's parameter type annotations."""
    parsers = {
        name: _TYPE_PARSERS[parameter.annotation]
        for name, parameter in inspect.signature(report).parameters.items()
        if parameter.annotation in _TYPE_PARSERS
    }
    pairs = (assignment.split("=") for assignment in assignments)
    try:
        return {name: parsers[name](value) for name, value in pairs}
    except (KeyError, ValueError) as error:
        supported = ", ".join(parsers) or "no parameters"
        raise SystemExit(
            f"Cannot use --set ({error}); {report.__name__} has {supported}"
        ) from error


def _write_or_show(df: DataFrame, given: Namespace) -> None:
    if given.output:
        df.write.parquet(given.output)
    else:
        df.show(given.rows, truncate=False)


def _settings_from_args(settings_cls: type, given: Namespace) -> object:
    return settings_cls(
        **{field.name: getattr(given, field.name) for field in fields(settings_cls)}
    )


def _table_and_file(text: str) -> tuple[str, str]:
    table, _, file_name = text.partition("=")
    if table not in EXPORT_COLUMNS or not file_name:
        raise ArgumentTypeError(
            f"expected TABLE=FILE with one of {', '.join(EXPORT_COLUMNS)}"
        )
    return table, file_name


_DATE_ARG_OPTIONS = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_ARGUMENTS = {
    "exports": {"help": "the folder of the nine CSV exports"},
    "warehouse": {"help": "the folder of the warehouse"},
    "name": {"choices": REPORTS, "metavar": "name", "help": "one of %(choices)s"},
    "job": {"choices": _STREAMING_JOBS, "metavar": "job", "help": "one of %(choices)s"},
    "inbox": {"help": "the folder with a subfolder of arriving files for each table"},
    "query": {"help": "one SELECT statement"},
    "--orders": {"type": int, "default": 1000},
    "--seed": {"type": int, "default": 0},
    "--date": {
        **_DATE_ARG_OPTIONS,
        "required": True,
        "help": "the day that the run stands for",
    },
    "--file-names": {
        "type": _table_and_file,
        "nargs": "+",
        "default": (),
        "metavar": "TABLE=FILE",
        "help": "exports that are not called TABLE.csv",
    },
    "--one-line-tables": {
        "choices": EXPORT_COLUMNS,
        "nargs": "+",
        "default": (),
        "metavar": "TABLE",
        "help": "exports without line breaks in fields, whose files many tasks may share",
    },
    "--scope": {
        "type": Scope,
        "default": Scope.NEW,
        "help": f"how far back to look: {', '.join(scope.value for scope in Scope)}",
    },
    "--customer-at-purchase": {
        "action": "store_true",
        "help": "key lines to where the customer lived on the order date",
    },
    "--grow-calendar": {
        "action": "store_true",
        "help": "add the years that the orders need",
    },
    "--order-changes": {
        "action": "store_true",
        "help": "follow orders that are sent again",
    },
    "--quarantine": {
        "action": "store_true",
        "help": "set bad rows aside, with their reasons",
    },
    "--payments": {
        "action": "store_true",
        "help": "also keep payments split over order lines",
    },
    "--sketches": {
        "action": "store_true",
        "help": "also keep sketches for distinct counts",
    },
    "--min-lines": {
        "type": int,
        "default": MIN_LINES,
        "help": "the smallest plausible fact",
    },
    "--max-lines": {
        "type": int,
        "default": MAX_LINES,
        "help": "the largest plausible fact",
    },
    "--first-day": _DATE_ARG_OPTIONS,
    "--last-day": _DATE_ARG_OPTIONS,
    "--states": {"nargs": "+", "default": ()},
    "--categories": {"nargs": "+", "default": ()},
    "--set": {
        "nargs": "+",
        "default": (),
        "metavar": "NAME=VALUE",
        "help": "the report's own parameters, such as today=2021-06-01",
    },
    "--csv": {"action": "store_true", "help": "the files are CSV instead of Parquet"},
    "--every": {
        "help": "keep running, and look for files this often, such as '5 minutes'"
    },
    "--output": {"help": "a new folder for all rows, as Parquet"},
    "--rows": {"type": int, "default": 40, "help": "how many rows to show"},
}
_EXTRACT_ARGS = ("--file-names", "--one-line-tables", "--scope")
_LOAD_ARGS = (
    "--customer-at-purchase",
    "--grow-calendar",
    "--order-changes",
    "--quarantine",
    "--payments",
)
_CHECK_ARGS = ("--min-lines", "--max-lines")
_FILTER_ARGS = ("--first-day", "--last-day", "--states", "--categories")
_COMMANDS: dict[str, tuple[Callable, Sequence[str]]] = {
    "sample": (_sample, ("exports", "--orders", "--seed")),
    "run": (
        _run,
        (
            "exports",
            "warehouse",
            "--date",
            *_EXTRACT_ARGS,
            *_LOAD_ARGS,
            *_CHECK_ARGS,
            "--sketches",
        ),
    ),
    "extract": (_extract, ("exports", "warehouse", "--date", *_EXTRACT_ARGS)),
    "clean": (_clean, ("warehouse", "--date", "--quarantine")),
    "load": (_load, ("warehouse", "--date", *_LOAD_ARGS)),
    "check": (_check, ("warehouse", "--date", *_CHECK_ARGS)),
    "marts": (_marts, ("warehouse", "--sketches")),
    "compact": (_compact, ("warehouse",)),
    "report": (
        _report,
        ("name", "warehouse", *_FILTER_ARGS, "--set", "--output", "--rows"),
    ),
    "sql": (_sql, ("warehouse", "query", "--output", "--rows")),
    "stream": (_stream, ("job", "inbox", "warehouse", "--csv", "--every")),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (command, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser
