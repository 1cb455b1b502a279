"""Tests for warehouse tables: snapshot isolation, keyed merges, and surrogate keys."""

from pathlib import Path

import pytest

from tallyhouse.sources.tables import Table, insert_absent, merge, synchronise
from tallyhouse.sources.warehouse import MissingTableError, Warehouse
from tests.support import assert_same_rows, make_dataframe

LINES = Table("lines", ("id",), "line_key", partition_by="month")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path)


@pytest.fixture
def lines(spark):
    return lambda *rows: make_dataframe(spark, rows, "id string, value int, month int")


def reopen_warehouse(warehouse: Warehouse, version: int | None = None) -> Warehouse:
    return Warehouse(warehouse.spark, warehouse.folder, version)


def read_ids(warehouse: Warehouse, table: str = "lines") -> list[str]:
    return sorted(row.id for row in warehouse.read(table).collect())


def merge_and_get_keys(warehouse: Warehouse, df) -> dict[str, int]:
    """Commit a merge and return a mapping from each stored ID to its surrogate key."""
    with warehouse.transaction():
        merge(warehouse, LINES, df)
    return dict(warehouse.read("lines").select("id", "line_key").collect())


def test_tables_become_visible_atomically_on_commit(warehouse, lines):
    with warehouse.transaction():
        warehouse.replace("lines", lines(("a", 1, 1)))
        warehouse.replace("totals", lines(("b", 1, 1)))
        assert read_ids(warehouse) == ["a"]
        assert reopen_warehouse(warehouse).tables() == []
    assert reopen_warehouse(warehouse).tables() == ["lines", "totals"]


def test_failed_transaction_rolls_back_tables_and_state(warehouse, lines):
    merge_and_get_keys(warehouse, lines(("a", 1, 1)))
    with pytest.raises(ZeroDivisionError), warehouse.transaction():
        warehouse.replace("lines", lines(("b", 1, 1)))
        warehouse.state["batch"] = 1
        raise ZeroDivisionError
    for reader in (warehouse, reopen_warehouse(warehouse)):
        assert read_ids(reader) == ["a"]
        assert "batch" not in reader.state
    assert len(warehouse.unused_folders()) == 1


def test_reader_keeps_its_snapshot_when_table_is_updated(warehouse, lines):
    merge_and_get_keys(warehouse, lines(("a", 1, 1)))
    snapshot_df = reopen_warehouse(warehouse).read("lines")
    merge_and_get_keys(warehouse, lines(("a", 2, 1)))
    assert snapshot_df.first().value == 1
    assert reopen_warehouse(warehouse, version=1).read("lines").first().value == 1
    assert reopen_warehouse(warehouse).read("lines").first().value == 2


def test_warehouse_opens_latest_version_by_default(warehouse):
    for version in range(1, 11):
        with warehouse.transaction():
            warehouse.state["number"] = version
        assert reopen_warehouse(warehouse).state == {"number": version}


def test_concurrent_writer_fails_instead_of_overwriting_first_commit(warehouse, lines):
    concurrent_writer = reopen_warehouse(warehouse)
    merge_and_get_keys(warehouse, lines(("a", 1, 1)))
    with pytest.raises(FileExistsError):
        merge_and_get_keys(concurrent_writer, lines(("b", 1, 1)))
    assert read_ids(reopen_warehouse(warehouse)) == ["a"]


def test_missing_table_error_includes_table_name(warehouse):
    with pytest.raises(MissingTableError, match="no table lines"):
        warehouse.read("lines")


def test_append_rejects_schema_mismatch(warehouse, lines):
    warehouse.append("lines", lines(("a", 1, 1)))
    with pytest.raises(ValueError, match="Cannot add"):
        warehouse.append("lines", lines(("b", 1, 1)).drop("value"))


def test_merge_keeps_surrogate_keys_stable_and_unique(warehouse, lines):
    assert merge_and_get_keys(warehouse, lines()) == {}
    initial_keys = merge_and_get_keys(
        warehouse, lines(*((f"id{n}", 0, n % 3) for n in range(30)))
    )
    final_keys = merge_and_get_keys(
        reopen_warehouse(warehouse),
        lines(*((f"id{n}", 1, n % 4) for n in range(20, 60))),
    )
    assert initial_keys.items() <= final_keys.items()
    assert (
        len(set(final_keys.values()) - {None})
        == reopen_warehouse(warehouse).row_count("lines")
        == 60
    )


def test_merge_rewrites_only_partitions_that_held_changed_rows(warehouse, lines):
    merge_and_get_keys(
        warehouse,
        lines(("moves", 1, 1), ("stays", 1, 1), ("same", 1, 2), ("unsent", 1, 3)),
    )
    unchanged_files = set(warehouse.read("lines", [2, 3]).inputFiles())
    merge_and_get_keys(
        warehouse, lines(("moves", None, 3), ("same", 1, 2), ("new", 1, 2))
    )
    stored_df = warehouse.read("lines")
    assert unchanged_files <= set(stored_df.inputFiles())
    assert_same_rows(
        stored_df.drop("line_key").collect(),
        [
            ("stays", 1, 1),
            ("same", 1, 2),
            ("new", 1, 2),
            ("unsent", 1, 3),
            ("moves", None, 3),
        ],
    )


def test_repeated_merge_creates_no_new_version(warehouse, lines):
    for _ in range(2):
        merge_and_get_keys(warehouse, lines(("a", None, 1)))
    assert warehouse.version == 1


def test_synchronise_deletes_only_in_scope_rows_missing_from_source(warehouse, lines):
    merge_and_get_keys(warehouse, lines(("a", 1, 1), ("b", 1, 1), ("c", 1, 2)))
    scope_df = lines(("b", 0, 1), ("c", 0, 2))
    synchronise(
        warehouse,
        LINES,
        scope_df.select("id"),
        lines(("b", 2, 1)),
        scope_df.select("month"),
    )
    assert_same_rows(
        warehouse.read("lines").drop("line_key").collect(), [("a", 1, 1), ("b", 2, 1)]
    )
    assert warehouse.partitions("lines") == [1]


def test_insert_absent_does_not_update_existing_rows(warehouse, lines):
    days_table = Table("days", ("id",))
    insert_absent(warehouse, days_table, lines(("a", 1, 1)))
    insert_absent(warehouse, days_table, lines(("a", 9, 9), ("b", 2, 2)))
    assert_same_rows(warehouse.read("days").collect(), [("a", 1, 1), ("b", 2, 2)])


def test_compaction_rewrites_fragmented_partitions_without_deleting_files(
    warehouse, lines
):
    warehouse.append("lines", lines(("old", 0, 1)), "month")
    for row_id in "abc":
        warehouse.append("lines", lines((row_id, 0, 2)), "month")
        warehouse.append("log", lines((row_id, 0, 2)))
    unchanged_files = warehouse.read("lines", [1]).inputFiles()
    all_files = set(Path(warehouse.folder).rglob("*.parquet"))

    warehouse.compact(most_writes=2)

    compacted = reopen_warehouse(warehouse)
    assert (read_ids(compacted), read_ids(compacted, "log")) == (
        ["a", "b", "c", "old"],
        ["a", "b", "c"],
    )
    assert (
        len(compacted.read("lines", [2]).inputFiles())
        == len(compacted.read("log").inputFiles())
        == 1
    )
    assert compacted.read("lines", [1]).inputFiles() == unchanged_files
    assert all_files <= set(Path(warehouse.folder).rglob("*.parquet"))
