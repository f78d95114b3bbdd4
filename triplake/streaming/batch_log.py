"""An append-only log of streaming results, so that write cost scales with the batch size."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from triplake.sources.literals import create_literal_df
from triplake.storage.layouts import ColumnPartitioning
from triplake.storage.tables import Table
from triplake.streaming.running import bind_to_batch_session

# Number of batches between compactions, which merge all earlier entries into one partition.
COMPACTION_INTERVAL = 100


@dataclass(frozen=True)
class BatchLog:
    """A merge-on-read view, ``result``, over the log table ``<result>_log``.

    ``fold`` is the SQL query that merges ``{entries}``. Its output must have the same schema as
    a log entry, so that compacted results can be merged again.
    """

    result: Table
    fold: str

    @property
    def entries(self) -> Table:
        """The log table, partitioned by ``batch_id``."""
        return self.result.companion("log", ColumnPartitioning("batch_id"))

    def create(self, schema: StructType) -> None:
        """Create the log table and the view, preserving any existing entries."""
        spark = self.result.spark
        self.entries.create_if_absent(
            add_batch_id(create_literal_df(spark, [], schema), 0).schema
        )
        view_sql = self.fold.format(entries=self.entries.name)
        spark.sql(f"CREATE OR REPLACE VIEW {self.result.name} AS {view_sql}")

    def before(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the entries from earlier batches, which are the same when a batch is replayed."""
        return (
            bind_to_batch_session(batch_df, self.entries)
            .read()
            .filter(col("batch_id") < batch_id)
        )

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch's entry, overwriting any previous attempt, and compact periodically."""
        log_table = bind_to_batch_session(df, self.entries)
        log_table.replace_partitions(add_batch_id(df, batch_id))
        if batch_id and batch_id % COMPACTION_INTERVAL == 0:
            compacted_df = log_table.spark.sql(
                self.fold, entries=self.before(df, batch_id)
            )
            current_batch_df = log_table.read_partitions([batch_id])
            log_table.replace(
                add_batch_id(compacted_df, batch_id - 1).unionByName(current_batch_df)
            )


def add_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    """Add a ``batch_id`` column to ``df``."""
    return df.withColumn("batch_id", lit(batch_id).cast("bigint"))
