"""Streaming job that maintains customer history from full customer exports."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.model.dimensions import DIM_CUSTOMER, export_snapshots
from tallyhouse.plans.dimensions import merge_customers
from tallyhouse.sources.raw import Source
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.runner import StreamSources


def maintain_customer_history(
    source: Source, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Merge incoming exports into the customer dimension, effective as of their ``export_date``.

    Exports must arrive complete and in date order. A micro-batch may contain several, and a
    redelivered export creates no new versions.
    """

    def process_batch(batch_df: DataFrame) -> None:
        merge_customers(warehouse, export_snapshots(batch_df))

    sources = StreamSources(source)
    return sources.start(
        sources.read("past_customers"),
        warehouse,
        DIM_CUSTOMER.name,
        process_batch,
        every,
    )
