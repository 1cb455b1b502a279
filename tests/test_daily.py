"""End-to-end tests of the daily run on synthetic exports, through the Python API and the CLI."""

import shutil
from datetime import date

import pytest
from tallyhouse.cli import main
from tallyhouse.plans.control import RUN_LOG_TABLE
from tallyhouse.sources.exports import csv_source
from tallyhouse.sources.schemas import EXPORT_COLUMNS
from tallyhouse.sources.warehouse import Warehouse
from tests.support import connect_duckdb

RUN_DATE = date(2020, 1, 1)


@pytest.fixture(scope="module")
def exports(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("exports"))
    assert main(["sample", folder, "--orders", "400"], spark) == 0
    return folder


@pytest.fixture(scope="module")
def exported(exports, empty):
    """Return a DuckDB connection with views over the sample CSV exports."""
    overrides = {table: f"""
            SELECT * REPLACE (row_no::BIGINT AS row_no), NULL::TIMESTAMP AS landed_at
            FROM read_csv('{exports}/{table}.csv/*.csv', all_varchar = true, header = true,
                          quote = '"', escape = '"')""" for table in EXPORT_COLUMNS}
    return connect_duckdb(empty, **overrides)


@pytest.fixture(scope="module")
def warehouse(spark, exports, tmp_path_factory) -> Warehouse:
    folder = str(tmp_path_factory.mktemp("warehouse"))
    assert main(["run", exports, folder, "--date", str(RUN_DATE)], spark) == 0
    return Warehouse(spark, folder)


def test_sample_contains_data_quality_issues(spark, exports, warehouse):
    assert (
        csv_source(spark, exports)("raw_orders").select("order_id").distinct().count()
        == 400
    )
    totals = warehouse.read("cleaning_report").groupBy().sum().first().asDict()
    assert all(totals.values())


def test_report_prints_results_and_rejects_unsupported_filters(
    spark, warehouse, capsys
):
    assert main(["report", "load_log_status", warehouse.folder], spark) == 0
    assert "raw_payments" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="takes no filters"):
        main(["report", "monthly_revenue", warehouse.folder, "--states", "AV"], spark)


def test_report_accepts_valid_parameters_and_rejects_invalid_ones(
    spark, warehouse, tmp_path
):
    command = ["report", "open_order_backlog", warehouse.folder]
    output = str(tmp_path / "backlog")
    date_params = ["first_day=2019-03-01", "last_day=2019-03-02"]
    main([*command, "--set", *date_params, "--output", output], spark)
    snapshot_dates = {row.snapshot_date for row in spark.read.parquet(output).collect()}
    assert snapshot_dates == {date(2019, 3, 1), date(2019, 3, 2)}
    for invalid_param in ("colour=red", "first_day=soon", "first_day"):
        with pytest.raises(SystemExit, match="has first_day, last_day"):
            main([*command, "--set", invalid_param], spark)
