"""Shared fixtures for the Spark session and source tables."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhouse.session import build_session
from tests.awkward import generate_edge_case_rows
from tests.support import TABLES, sample_data_folder, make_source_table, write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            # DST skips midnight in this time zone, which exposes time-zone-dependent results.
            "spark.sql.session.timeZone": "America/Havana",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def messy(tmp_path_factory) -> str:
    """Return a folder of the smallest sample tables, with edge-case rows added to each."""
    folder = tmp_path_factory.mktemp("messy")
    edge_case_rows = generate_edge_case_rows()
    for table in TABLES:
        edge_cases = make_source_table(table, edge_case_rows[table], first_row_no=10**9)
        sample = pq.read_table(f"{sample_data_folder('sf0.001')}/{table}.parquet").cast(
            edge_cases.schema
        )
        pq.write_table(
            pa.concat_tables([edge_cases, sample]), folder / f"{table}.parquet"
        )
    return str(folder)


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Return a folder in which every source table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))
