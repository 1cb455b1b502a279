"""Tests that streaming jobs produce correct tables after each batch, in any arrival order."""

from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.cli import main
from tallyhouse.sources.exports import csv_stream_source, write_export
from tallyhouse.sources.raw import parquet_stream_source
from tallyhouse.sources.schemas import TEXT_COLUMNS
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import customers, lines, orders, reviews
from tests.support import assert_same_rows, collect_rows, make_source, make_source_table


class StreamHarness:
    """Writes rows as new input files, then restarts the job from its checkpoint."""

    def __init__(self, spark, folder: Path, job):
        self.spark = spark
        self.job = job
        self.numbers = count()
        self.inbox = folder / "inbox"
        self.folder = folder / "warehouse"
        for table in TEXT_COLUMNS:
            (self.inbox / table).mkdir(parents=True)

    def __call__(self, warehouse_cls=Warehouse, **tables) -> Warehouse:
        for table, rows in tables.items():
            path = self.inbox / table / f"{next(self.numbers)}.parquet"
            pq.write_table(make_source_table(table, rows), path)
        source = parquet_stream_source(self.spark, str(self.inbox))
        self.job(source, warehouse_cls(self.spark, self.folder)).awaitTermination()
        return Warehouse(self.spark, self.folder)


class CrashAfterPublish(Warehouse):
    """Fails after publishing a batch but before Spark commits it to the checkpoint."""

    def _publish(self) -> None:
        super()._publish()
        raise ConnectionError("made up for the test")


def make_order(
    row_no: int, order_id: str | None, purchased_at: str = "2019-05-06", **overrides
) -> dict:
    defaults = {
        "customer_id": "c",
        "order_status": "shipped",
        "order_purchase_timestamp": purchased_at,
    }
    return {"row_no": row_no, "order_id": order_id, **defaults, **overrides}


def item(row_no: int, order_id: str, order_item_id: str, price: str) -> dict:
    return {
        "row_no": row_no,
        "order_id": order_id,
        "order_item_id": order_item_id,
        "price": price,
    }


def make_landed_row(order_id: str | None, month: int, day: int) -> dict:
    return {"order_id": order_id, "landed_at": datetime(2019, month, day)}


def test_daily_revenue_updates_when_orders_change_date_or_are_canceled(spark, tmp_path):
    run_stream = StreamHarness(spark, tmp_path, lines.maintain_daily_revenue)

    def run_and_get_revenue(**tables) -> list[tuple]:
        return sorted(collect_rows(run_stream(**tables).read(lines.DAILY_REVENUE)))

    items = [item(10, "a", "1", "5"), item(11, "a", "2", "6"), item(12, "b", "1", "7")]
    assert run_and_get_revenue(raw_order_items=items) == []
    assert run_and_get_revenue(
        raw_orders=[make_order(10, "a"), make_order(11, "b")],
        raw_order_items=[item(13, "a", "1", "500")],
    ) == [(date(2019, 5, 6), 18, 3, 2)]
    assert run_and_get_revenue(
        raw_orders=[
            make_order(1, "a", "2019-05-07"),
            make_order(2, "b", order_status="canceled"),
        ]
    ) == [(date(2019, 5, 7), 11, 2, 1)]


def test_batch_reads_earlier_batches_only_for_overflow_of_its_own_orders(
    spark, tmp_path
):
    run_stream = StreamHarness(spark, tmp_path, lines.maintain_daily_revenue)
    batches_read = []

    class ReadTrackingWarehouse(Warehouse):
        def read(self, table, partitions=None):
            if table != lines.DAILY_REVENUE:
                batches_read.extend(partitions)
            return super().read(table, partitions)

    def run_and_get_metrics(**tables) -> list[tuple]:
        return collect_rows(
            run_stream(ReadTrackingWarehouse, **tables)
            .read(lines.DAILY_REVENUE)
            .drop("order_date")
        )

    initial_items = [
        item(5, "small", "1", "5"),
        item(6, "large", "5000", "7"),
        item(7, "large", "x", "9"),
    ]
    with pytest.raises(StreamingQueryException):
        run_stream(
            CrashAfterPublish,
            raw_orders=[make_order(1, "large")],
            raw_order_items=initial_items,
        )
    assert run_and_get_metrics(raw_orders=[make_order(2, "small")]) == [(21, 3, 2)]
    assert run_and_get_metrics(raw_order_items=[item(1, "small", "1", "6")]) == [
        (22, 3, 2)
    ]
    assert batches_read == []
    assert run_and_get_metrics(raw_order_items=[item(2, "large", "5000", "1")]) == [
        (16, 3, 2)
    ]
    assert len(batches_read) == 2


def test_order_states_resolve_by_row_number_and_are_idempotent_on_replay(
    spark, tmp_path
):
    run_stream = StreamHarness(spark, tmp_path, orders.track_order_states)
    delivered = make_order(
        5, "a", order_status="Delivered", order_delivered_customer_date="2019-05-09"
    )
    with pytest.raises(StreamingQueryException):
        run_stream(
            CrashAfterPublish,
            raw_orders=[delivered | make_landed_row("a", 6, 1), make_order(6, None)],
        )
    warehouse = run_stream(
        raw_orders=[
            make_order(1, "a", order_status="created") | make_landed_row("a", 5, 1),
            make_order(9, "a", order_status="NA") | make_landed_row("a", 5, 2),
        ]
    )
    assert collect_rows(warehouse.read(orders.ORDER_STATES.name)) == [
        ("a", "created", None, datetime(2019, 5, 9), 3, datetime(2019, 6, 1), 201905)
    ]


def test_overdue_orders_are_flagged_then_cleared_by_on_time_payment(spark, tmp_path):
    run_stream = StreamHarness(spark, tmp_path, orders.flag_unpaid_orders)

    def run_and_get_flags(**tables) -> dict:
        flags = run_stream(**tables).read(orders.UNPAID_ORDERS.name).collect()
        assert len(flags) == len({flag.order_id for flag in flags})
        return {flag.order_id: flag.first_payment_at for flag in flags}

    initial_orders = [
        make_landed_row("a", 5, 1),
        make_landed_row("b", 5, 1),
        make_landed_row("c", 5, 8),
        make_landed_row(None, 9, 9),
    ]
    assert (
        run_and_get_flags(
            raw_orders=initial_orders, raw_payments=[make_landed_row("c", 4, 1)]
        )
        == {}
    )
    assert run_and_get_flags(raw_orders=[make_landed_row("d", 6, 1)]) == {
        "a": None,
        "b": None,
    }
    payments = [make_landed_row("a", 5, 8), make_landed_row("b", 5, 9)]
    assert run_and_get_flags(raw_payments=payments) == {"b": datetime(2019, 5, 9)}


def test_review_is_counted_once_in_each_of_seven_sliding_windows(spark, tmp_path):
    run_stream = StreamHarness(spark, tmp_path, reviews.monitor_reviews)
    good_review = {
        "order_id": "a",
        "review_score": "5",
        "review_creation_date": "2019-05-13",
    }
    poor_review = {
        "order_id": "a",
        "review_score": "2",
        "review_creation_date": "2019-05-07 23:00:00",
    }
    run_stream(
        raw_reviews=[good_review, good_review, good_review | {"review_score": "tbd"}]
    )
    warehouse = run_stream(
        raw_reviews=[good_review | {"review_score": "5.0"}, poor_review]
    )
    assert_same_rows(
        warehouse.read(reviews.REVIEW_WINDOWS).drop("total_score").collect(),
        [
            *((date(2019, 5, day), 1, 1, 2.0) for day in range(1, 7)),
            (date(2019, 5, 7), 2, 1, 3.5),
            *((date(2019, 5, day), 1, 0, 5.0) for day in range(8, 14)),
        ],
    )


def test_replayed_customer_export_creates_no_new_version(spark, tmp_path):
    run_stream = StreamHarness(spark, tmp_path, customers.maintain_customer_history)
    export_dates = [date(2019, month, 1) for month in (1, 2, 3)]
    exports = [
        {"customer_id": "c", "customer_city": city, "export_date": export_date}
        for city, export_date in zip(("Ash", "Elm", " ELM"), export_dates, strict=True)
    ]
    (first_version,) = (
        run_stream(past_customers=exports[:1]).read("dim_customer").collect()
    )
    versions = (
        run_stream(past_customers=exports[1:])
        .read("dim_customer")
        .orderBy("valid_from")
        .collect()
    )
    city_history = [(row.customer_city, row.valid_to) for row in versions]
    assert city_history == [("ash", export_dates[1]), ("elm", None)]
    assert (
        first_version.customer_key
        == versions[0].customer_key
        != versions[1].customer_key
    )
    assert_same_rows(
        run_stream(past_customers=exports).read("dim_customer").collect(), versions
    )


def test_csv_orders_are_staged_exactly_once_across_a_crash(spark, tmp_path):
    rows = [
        make_order(1, "a"),
        make_order(2, "a"),
        make_order(3, None),
        make_order(4, "b", "soon"),
    ]
    export_df = make_source(spark, raw_orders=rows)("raw_orders").repartition(2)
    write_export(export_df, f"{tmp_path}/raw_orders/monday", "raw_orders")
    source = csv_stream_source(spark, str(tmp_path), files_per_batch=1)
    folder = tmp_path / "warehouse"

    with pytest.raises(StreamingQueryException):
        orders.stage_orders(source, CrashAfterPublish(spark, folder)).awaitTermination()
    orders.stage_orders(source, Warehouse(spark, folder)).awaitTermination()

    warehouse = Warehouse(spark, folder)
    staged_df = warehouse.read(orders.STAGED_ORDERS).select(
        "row_no", "order_status", "order_month"
    )
    assert sorted(collect_rows(staged_df)) == [
        (1, "shipped", 201905),
        (2, "shipped", 201905),
    ]
    quarantined_df = warehouse.read(orders.QUARANTINED_ORDERS)
    assert sorted(row.row_no for row in quarantined_df.collect()) == [3, 4]
    for row in quarantined_df.collect():
        assert timedelta(0) <= row.loaded_at - row.landed_at < timedelta(minutes=30)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (orders.stage_orders, orders.STAGED_ORDERS),
        (orders.track_order_states, "order_states"),
    ],
)
def test_stream_handles_malformed_records_and_both_line_endings(
    spark, tmp_path, job, table
):
    header = ",".join(["row_no", *TEXT_COLUMNS["raw_orders"]])
    overlong_record = "3,long,c,shipped,2019-05-06,,,,,extra"
    (tmp_path / "raw_orders").mkdir()
    for filename, line_ending, records in (
        ("lf.csv", "\n", ["1,short,c,shipped,2019-05-06", overlong_record]),
        ("crlf.csv", "\r\n", ["2,whole,c,shipped,2019-05-06,,,,2019-05-20"]),
    ):
        (tmp_path / "raw_orders" / filename).write_bytes(
            line_ending.join([header, *records, ""]).encode()
        )
    source = csv_stream_source(spark, str(tmp_path))
    job(source, Warehouse(spark, tmp_path / "w")).awaitTermination()

    warehouse = Warehouse(spark, tmp_path / "w")
    assert sorted(row.order_id for row in warehouse.read(table).collect()) == [
        "short",
        "whole",
    ]
    rejected_df = warehouse.read(f"{table}_refused").select(
        "table_name", "flaw", "record_text"
    )
    assert collect_rows(rejected_df) == [("raw_orders", "overlong", overlong_record)]


def test_cli_runs_csv_stream(spark, tmp_path):
    export_rows = [
        {"customer_id": "c", "customer_city": "Ash", "export_date": date(2019, 2, 1)}
    ]
    export_df = make_source(spark, past_customers=export_rows)("past_customers")
    write_export(export_df, f"{tmp_path}/past_customers/february", "past_customers")
    folder = str(tmp_path / "warehouse")

    assert (
        main(
            ["stream", "maintain_customer_history", str(tmp_path), folder, "--csv"],
            spark,
        )
        == 0
    )
    versions_df = (
        Warehouse(spark, folder)
        .read("dim_customer")
        .select("customer_city", "valid_from")
    )
    assert collect_rows(versions_df) == [("ash", date(2019, 2, 1))]
