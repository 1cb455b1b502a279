"""Exactly-once streaming writes to the warehouse.

Each batch ID is committed in the same transaction as the batch's writes, so a batch that Spark
replays after a crash is detected and skipped. Rejected CSV records do not fail the stream: they
are written in full to the dead-letter table ``<stream>_refused``.
"""

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.joins import union_all
from tallyhouse.sources.exports import PARSE_ERROR_COLUMNS, is_rejected
from tallyhouse.sources.raw import Source
from tallyhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def batch_marker() -> Column:
    """Return the micro-batch timestamp in epoch milliseconds, which identifies the batch."""
    return F.unix_millis(F.current_timestamp())


class StreamSources:
    """The source tables of one streaming query. Rejected records bypass its transformations."""

    def __init__(self, source: Source):
        self._source = source
        self._refused: list[DataFrame] = []

    def read(self, table: str) -> DataFrame:
        """Return a stream of the table's accepted rows."""
        df = self._source(table)
        if "flaw" not in df.columns:
            return df
        record = F.struct(
            F.lit(table).alias("table_name"), "row_no", *PARSE_ERROR_COLUMNS
        )
        self._refused.append(df.filter(is_rejected()).select(record.alias("refused")))
        return df.filter(~is_rejected())

    def start(
        self,
        stream_df: DataFrame,
        warehouse: Warehouse,
        name: str,
        process_batch: Callable[[DataFrame], None],
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start or resume the stream ``name``, processing each micro-batch in its own transaction.

        By default the query processes all available data and stops. With a ``trigger_interval``,
        such as "5 minutes", it keeps running. Each batch is cached while ``process_batch`` runs.
        """
        last_batch_key = f"last_batch.{name}"

        def route_batch(batch_df: DataFrame) -> None:
            if self._refused:
                rejected_df = batch_df.filter("refused IS NOT NULL").select("refused.*")
                if rejected_count := rejected_df.count():
                    log.warning("Stream %s refused %d records", name, rejected_count)
                    warehouse.append(f"{name}_refused", rejected_df)
                batch_df = batch_df.filter("refused IS NULL").drop("refused")
            process_batch(batch_df)

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id <= warehouse.state.get(last_batch_key, -1):
                log.info("Batch %d of %s was applied before", batch_id, name)
                # A stateful query commits its state only if the batch is consumed.
                batch_df.write.format("noop").mode("append").save()
                return
            try:
                with warehouse.transaction():
                    route_batch(batch_df.persist())
                    warehouse.state[last_batch_key] = batch_id
            finally:
                batch_df.unpersist()

        writer = union_all([stream_df, *self._refused]).writeStream.outputMode("update")
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        checkpoint_path = f"{warehouse.folder}/_streams/{name}"
        return (
            writer.foreachBatch(commit_batch)
            .trigger(**trigger)
            .start(checkpointLocation=checkpoint_path)
        )
