"""Helpers for running streaming queries that write to tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from triplake.operators.merge import make_replace_resolver, upsert
from triplake.session import scoped_settings, wide_row_settings
from triplake.storage.lease import sole_writer
from triplake.storage.scratch import ScratchDirectory
from triplake.storage.tables import Table

# State grows with the number of keys, so keep it on executor disks rather than on the heap.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class RunningStream:
    """A started streaming query and its output tables, with the primary table first."""

    query: StreamingQuery
    tables: tuple[Table, ...]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return the contents of its primary table."""
        self.query.awaitTermination()
        return self.tables[0].read()


def start(
    stream_df: DataFrame,
    tables: Sequence[Table],
    write_batch: Callable[[DataFrame, int], None],
    *,
    output_mode: str = "append",
    every: str | None = None,
    checkpoint: str | None = None,
) -> RunningStream:
    """Start a streaming query that passes each micro-batch to ``write_batch``.

    By default the query processes all available data and stops, which suits scheduled jobs. Set
    ``every`` to a trigger interval such as ``"1 hour"`` to keep it running. The checkpoint defaults
    to the primary table's metadata directory so that a restarted query can find it.
    """
    spark = stream_df.sparkSession
    # Spark disables AQE for stateful streams, but micro-batch writes are ordinary batch jobs.
    aqe_conf = {
        "spark.sql.adaptive.enabled": spark.conf.get("spark.sql.adaptive.enabled")
    }

    def write_and_refresh(batch_df: DataFrame, batch_id: int) -> None:
        with scoped_settings(batch_df.sparkSession, aqe_conf):
            write_batch(batch_df, batch_id)
        for table in tables:
            spark.catalog.refreshTable(table.name)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.foreachBatch(write_and_refresh)
        .outputMode(output_mode)
        .trigger(**trigger)
        .queryName(tables[0].name)
        .option("checkpointLocation", checkpoint or tables[0].side_folder("checkpoint"))
    )
    # A streaming query retains the session config it was started with.
    with scoped_settings(spark, _ROCKSDB_STATE_STORE_CONF), wide_row_settings(spark):
        return RunningStream(writer.start(), tuple(tables))


def start_upsert_stream(
    aggregated_df: DataFrame, table: Table, key: Sequence[str], every: str | None = None
) -> RunningStream:
    """Write a streaming aggregation to ``table``, upserting the groups updated in each batch."""
    table.create_if_absent(aggregated_df.schema)

    def write_batch(updates_df: DataFrame, _: int) -> None:
        target = bind_to_batch_session(updates_df, table)
        with sole_writer(target), ScratchDirectory(target.spark) as scratch:
            upsert(target, scratch.keep(updates_df), make_replace_resolver(key))

    return start(aggregated_df, [table], write_batch, output_mode="update", every=every)


def bind_to_batch_session(batch_df: DataFrame, table: Table) -> Table:
    """Return ``table`` bound to the micro-batch's session, which has its own file listing cache."""
    return replace(table, spark=batch_df.sparkSession)
