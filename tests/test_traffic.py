"""How many bytes the jobs shuffle and write. All rows here are made up for the tests."""

import random
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyhouse.learning.features import with_features
from tallyhouse.model.cleaning import ITEMS
from tallyhouse.operators import baskets, sieve
from tallyhouse.operators.dedupe import deduplicate, deduplicate_with_bloom_filter
from tallyhouse.plans.extract import ExtractError, Scope, extract
from tallyhouse.session import from_records, written
from tallyhouse.sources.exports import csv_source, read_export, write_export
from tallyhouse.sources.raw import parquet_source, parquet_stream_source
from tallyhouse.sources.schemas import EXPORT_COLUMNS
from tallyhouse.sources.tables import Table, audited_merge, merge, with_outcomes
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.lines import DAILY_REVENUE, maintain_daily_revenue
from tests.support import (
    assert_same_rows,
    make_dataframe,
    collect_rows,
    settings,
    write_tables,
)

RUN_DATE = date(2020, 1, 1)
ROW_COUNT = 2000
ROW_WIDTH = 1000
PAYLOAD_BYTES = ROW_COUNT * ROW_WIDTH
NOTES = Table("notes", ("order_id",))


def random_payload(seed: int) -> str:
    """Return a random hex string that shuffle compression cannot shrink."""
    return random.Random(seed).randbytes(ROW_WIDTH // 2).hex()


def make_orders(count: int = ROW_COUNT) -> list[dict]:
    """Build orders that all have the same purchase timestamp."""
    return [
        {"order_id": f"o{n}", "order_purchase_timestamp": "2019-01-01"}
        for n in range(count)
    ]


def make_wide_items(count: int = ROW_COUNT) -> list[dict]:
    """Build one item per order, each with a long product ID."""
    return [
        {"order_id": f"o{n}", "product_id": random_payload(n), "price": "1"}
        for n in range(count)
    ]


def notes(spark, text_by_order_id: dict):
    """Return a file-backed DataFrame with one text value per order."""
    return written(
        from_records(
            spark, list(text_by_order_id.items()), "order_id string, text string"
        )
    )


def data_size_bytes(folder) -> int:
    """Return the total size of the data files in a local folder and its subfolders."""
    files = Path(str(folder).removeprefix("file:")).rglob("part-*")
    return sum(file.stat().st_size for file in files)


@contextmanager
def shuffling_less_than(spark, limit: float) -> Iterator[None]:
    """Assert that the block shuffles fewer than ``limit`` bytes with auto-broadcast disabled."""
    local_dirs = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().localDirs()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir.getPath()).glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    shuffle_bytes = 0
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
    for file in list_shuffle_files() - existing_files:
        with suppress(FileNotFoundError):
            shuffle_bytes += file.stat().st_size
    assert shuffle_bytes < limit


def test_saturated_bloom_filter_does_not_change_deduplication_results(
    spark, monkeypatch
):
    monkeypatch.setattr(sieve, "_WORD_BITS", 2)
    records = [(n, f"k{n % 400}", n % 2 or None, f"v{n}") for n in range(500)]
    records += [
        (500, None, None, "a"),
        (501, None, None, None),
        (None, "unplaced", 1, "b"),
    ]
    df = make_dataframe(spark, records, "row_no long, a string, b int, v string")
    keys = ["a", "b"]
    for keep in ("first", "last"):
        result_df = deduplicate_with_bloom_filter(df, keys, keep)
        assert_same_rows(result_df.collect(), deduplicate(df, keys, keep).collect())


def test_stored_tables_compress_random_ids(spark, tmp_path):
    df = notes(spark, {f"o{n}": random_payload(n) for n in range(ROW_COUNT)})
    Warehouse(spark, tmp_path).replace(NOTES.name, df)
    for folder in (tmp_path, df.inputFiles()[0].rpartition("/")[0]):
        assert 0 < data_size_bytes(folder) < 0.6 * PAYLOAD_BYTES


def test_cleaning_raw_items_avoids_full_shuffle(spark, tmp_path):
    items = [
        *make_wide_items(),
        {"order_id": "o0", "product_id": "later copy", "price": "2"},
    ]
    raw_df = parquet_source(spark, write_tables(tmp_path, raw_order_items=items))(
        ITEMS.source
    )
    with shuffling_less_than(spark, PAYLOAD_BYTES / 10):
        product_by_order_id = dict(
            ITEMS.clean(raw_df).select("order_id", "product_id").collect()
        )
    assert product_by_order_id == {f"o{n}": random_payload(n) for n in range(ROW_COUNT)}


def test_unnumbered_export_with_rejected_records_is_staged_in_one_write(
    spark, tmp_path
):
    # The last record intentionally has an extra field.
    records = [",".join(EXPORT_COLUMNS["raw_sellers"]), "s1,1,a,AV", "s2,2,b,AV,x"]
    (tmp_path / "raw_sellers.csv").write_text("\n".join(records))
    warehouse = Warehouse.scratch(spark)
    (result,) = extract(
        warehouse, csv_source(spark, str(tmp_path)), RUN_DATE, ["raw_sellers"]
    )
    assert (result.rows_loaded, result.rows_quarantined) == (1, 1)
    assert warehouse.unused_folders() == []


def test_outcomes_are_added_without_shuffling_unchanged_rows(spark):
    warehouse = Warehouse.scratch(spark)
    merge(
        warehouse,
        NOTES,
        notes(spark, {f"o{n}": random_payload(n) for n in range(ROW_COUNT)}),
    )
    incoming_notes = {f"o{n}": random_payload(n) for n in range(1, ROW_COUNT + 1)} | {
        "o7": "changed"
    }
    changes = audited_merge(warehouse, NOTES, notes(spark, incoming_notes))
    with shuffling_less_than(spark, PAYLOAD_BYTES / 10):
        rows = with_outcomes(warehouse.read(NOTES.name), changes, NOTES).collect()
    assert len(rows) == ROW_COUNT + 1
    outcomes = {row.order_id: row.outcome for row in rows if row.outcome != "unchanged"}
    assert outcomes == {"o0": "kept", "o7": "updated", f"o{ROW_COUNT}": "inserted"}


def test_compressed_export_round_trips(spark, tmp_path):
    items = [*make_wide_items(), {"order_id": ' "a",\r\nb\n'}]
    raw_df = parquet_source(spark, write_tables(tmp_path, raw_order_items=items))(
        ITEMS.source
    )
    path = str(tmp_path / "items.csv")
    columns = ["row_no", *EXPORT_COLUMNS[ITEMS.source]]
    write_export(raw_df, path, ITEMS.source, compressed=True)
    assert 0 < data_size_bytes(path) < 0.7 * PAYLOAD_BYTES
    reloaded_df = read_export(spark, path, ITEMS.source)
    assert_same_rows(
        reloaded_df.select(columns).collect(), raw_df.select(columns).collect()
    )


def test_backfill_shuffles_only_row_numbers_of_staged_rows(spark, tmp_path):
    orders = [
        row | {"customer_id": random_payload(n)} for n, row in enumerate(make_orders())
    ]
    initial_source = parquet_source(
        spark, write_tables(tmp_path / "early", raw_orders=orders[:-5])
    )
    updated_source = parquet_source(
        spark, write_tables(tmp_path / "late", raw_orders=orders)
    )
    warehouse = Warehouse.scratch(spark)
    extract(warehouse, initial_source, RUN_DATE, ["raw_orders"])
    with shuffling_less_than(spark, PAYLOAD_BYTES / 10):
        (result,) = extract(
            warehouse, updated_source, RUN_DATE, ["raw_orders"], Scope.BACKFILL
        )
    assert (result.rows_loaded, result.rows_staged) == (5, ROW_COUNT)


def test_items_are_filtered_to_extracted_orders_without_being_shuffled(spark, tmp_path):
    tables = {
        "raw_orders": make_orders(ROW_COUNT // 2),
        "raw_order_items": make_wide_items(),
    }
    source = parquet_source(spark, write_tables(tmp_path, **tables))
    with shuffling_less_than(spark, PAYLOAD_BYTES / 10):
        _, items_result = extract(Warehouse.scratch(spark), source, RUN_DATE, tables)
    assert items_result.rows_loaded == ROW_COUNT // 2


def test_saturated_bloom_filter_does_not_change_join_results(spark, monkeypatch):
    monkeypatch.setattr(sieve, "_WORD_BITS", 2)
    records = [(n % 400 or None, n) for n in range(500)]
    lookup_keys = set(range(3, 400, 3))
    df = make_dataframe(spark, records, "id long, n long")
    lookup_df = make_dataframe(
        spark, [(key,) for key in (*lookup_keys, 3, None)], "id long"
    )
    matched_rows = [row for row in records if row[0] in lookup_keys]
    unmatched_rows = [row for row in records if row[0] not in lookup_keys]
    assert_same_rows(
        sieve.bloom_semi_join(df, lookup_df, ["id"]).collect(), matched_rows
    )
    assert_same_rows(
        sieve.bloom_anti_join_low_overlap(df, lookup_df, ["id"]).collect(),
        unmatched_rows,
    )
    assert_same_rows(
        sieve.bloom_anti_join_high_overlap(df, lookup_df, "id").collect(),
        unmatched_rows,
    )
    result_df = sieve.only_matching(df, lookup_df, "id", also=F.col("n") < 3)
    assert_same_rows(result_df.collect(), [*matched_rows, *records[:3]])


def test_small_baskets_with_same_items_share_hub_edges(spark):
    items_df = make_dataframe(
        spark, [(0, ROW_COUNT), (1, ROW_COUNT)], "item_no long, weight long"
    )
    basket_items_df = items_df.crossJoin(
        spark.range(ROW_COUNT).toDF("basket")
    ).withColumn("size", F.lit(2))
    item_to_hub_df, hub_to_item_df = baskets._build_hub_edges(items_df, basket_items_df)
    assert sorted(collect_rows(item_to_hub_df)) == [
        (0, ROW_COUNT, -2, ROW_COUNT),
        (1, ROW_COUNT, -1, ROW_COUNT),
    ]
    assert sorted(collect_rows(hub_to_item_df)) == [(0, -1), (1, -2)]


def test_rerun_stages_pending_items_without_shuffling_them(spark, tmp_path):
    tables = {"raw_orders": make_orders(), "raw_order_items": make_wide_items()}
    raw_source = parquet_source(spark, write_tables(tmp_path, **tables))
    warehouse = Warehouse.scratch(spark)
    export_source = csv_source(spark, str(tmp_path))
    write_export(raw_source("raw_orders"), f"{tmp_path}/raw_orders.csv", "raw_orders")
    with pytest.raises(ExtractError):
        extract(warehouse, export_source, RUN_DATE, tables)
    write_export(
        raw_source(ITEMS.source), f"{tmp_path}/{ITEMS.source}.csv", ITEMS.source
    )
    with shuffling_less_than(spark, PAYLOAD_BYTES / 10):
        orders_result, items_result = extract(
            warehouse, export_source, RUN_DATE, tables
        )
    assert (orders_result.rows_loaded, items_result.rows_loaded) == (0, ROW_COUNT)


def test_initial_extract_shuffles_only_order_ids_of_both_tables(spark, tmp_path):
    tables = {
        "raw_orders": make_orders(),
        "raw_order_items": [*make_wide_items(ROW_COUNT + 5), {}],
    }
    source = parquet_source(spark, write_tables(tmp_path, **tables))
    with shuffling_less_than(spark, 2 * ROW_COUNT * 12):
        _, items_result = extract(Warehouse.scratch(spark), source, RUN_DATE, tables)
    assert items_result.rows_loaded == ROW_COUNT


def test_late_item_extract_does_not_shuffle_staged_items(spark, tmp_path):
    tables = {
        "raw_orders": make_orders(),
        "raw_order_items": make_wide_items(ROW_COUNT - 5),
    }
    initial_source = parquet_source(spark, write_tables(tmp_path / "early", **tables))
    tables["raw_order_items"] = make_wide_items()
    updated_source = parquet_source(spark, write_tables(tmp_path / "late", **tables))
    warehouse = Warehouse.scratch(spark)
    extract(warehouse, initial_source, RUN_DATE, tables)
    with shuffling_less_than(spark, PAYLOAD_BYTES / 10):
        _, items_result = extract(
            warehouse, updated_source, RUN_DATE, tables, Scope.LATE_CHILDREN
        )
    assert (items_result.rows_loaded, items_result.rows_staged) == (5, ROW_COUNT)


def test_late_item_extract_shuffles_only_orders_with_late_items(spark, tmp_path):
    orders = [
        row | {"order_id": random_payload(n)} for n, row in enumerate(make_orders())
    ]
    items = [
        {"order_id": random_payload(n), "price": "1"} for n in range(ROW_COUNT + 3)
    ]
    tables = {"raw_orders": orders, "raw_order_items": items[5:]}
    initial_source = parquet_source(spark, write_tables(tmp_path / "early", **tables))
    tables["raw_order_items"] = items[5:] + items[:5]
    updated_source = parquet_source(spark, write_tables(tmp_path / "late", **tables))
    warehouse = Warehouse.scratch(spark)
    extract(warehouse, initial_source, RUN_DATE, tables)
    with shuffling_less_than(spark, PAYLOAD_BYTES / 10):
        _, items_result = extract(
            warehouse, updated_source, RUN_DATE, tables, Scope.LATE_CHILDREN
        )
    assert (items_result.rows_loaded, items_result.rows_staged) == (5, ROW_COUNT)


def test_grouping_key_is_shuffled_only_for_its_own_join(spark):
    df = notes(spark, {f"o{n}": str(n) for n in range(ROW_COUNT)})
    digests = [F.sha2(F.concat("text", F.lit(f"/{n}")), 512) for n in range(8)]
    groupings = [["text"]] * 4 + [[F.substring(F.concat(*digests), 1, ROW_WIDTH)]]
    with shuffling_less_than(spark, 6 * PAYLOAD_BYTES):
        rows = with_features(df, ["order_id"], F.lit(1.0), groupings, []).collect()
    assert [row.features for row in rows] == [[0.0] * 10] * ROW_COUNT


def test_order_history_state_uses_rocksdb_in_externally_created_session(
    spark, tmp_path
):
    orders = [row | {"order_status": "delivered"} for row in make_orders(1)]
    tables = {"raw_orders": orders, "raw_order_items": make_wide_items(1)}
    raw_source = parquet_source(spark, write_tables(tmp_path, **tables))
    for table in tables:
        raw_source(table).write.parquet(f"{tmp_path}/inbox/{table}")
    external_session = spark.newSession()
    external_session.conf.unset("spark.sql.streaming.stateStore.providerClass")
    warehouse = Warehouse(external_session, tmp_path / "warehouse")
    query = maintain_daily_revenue(
        parquet_stream_source(external_session, f"{tmp_path}/inbox"), warehouse
    )
    query.awaitTermination()
    (state_operator,) = query.lastProgress.stateOperators
    assert state_operator.customMetrics["rocksdbPutCount"] > 0
    assert warehouse.row_count(DAILY_REVENUE) == 1
