"""Table partitioning schemes and how each distributes rows before a write.

Spark's Parquet tables cannot be partitioned by an expression, so a layout stores a derived
partition column, which is dropped when the table is read.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import ClassVar, Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, to_date, trunc, xxhash64

from triplake.operators.spreading import range_partition


@dataclass(frozen=True)
class ColumnPartitioning:
    """Partitions by an existing column without a shuffle. Input should already be grouped by it."""

    column: str
    derived: ClassVar[bool] = False

    def value(self) -> Column:
        """Return the partition value expression."""
        return col(self.column)

    def arrange(self, df: DataFrame) -> DataFrame:
        """Return ``df`` unchanged, since it needs no repartitioning before the write."""
        return df


@dataclass(frozen=True)
class ByPeriod:
    """Partitions by the day or month of a time column, optionally clustering each partition."""

    column: str
    time: str
    unit: Literal["day", "month"] = "day"
    cluster_by: tuple[str, ...] = ()
    derived: ClassVar[bool] = True

    def period_of(self, timestamp: Column) -> Column:
        """Truncate ``timestamp`` to its day or month and return it as a date."""
        day = to_date(timestamp)
        return day if self.unit == "day" else trunc(day, "month")

    def value(self) -> Column:
        """Return the partition value expression."""
        return self.period_of(col(self.time))

    def arrange(self, df: DataFrame) -> DataFrame:
        """Add the partition column and repartition for writing.

        Small partitions are written as one file and large ones as many. Clustered rows are range
        partitioned and sorted, so each file of a large partition covers few cluster key values
        and a filter on that key can skip files using their statistics.
        """
        keyed_df = df.withColumn(self.column, self.value())
        if self.cluster_by:
            return range_partition(keyed_df, self.column, *self.cluster_by, self.time)
        return keyed_df.hint("rebalance", self.column)


@dataclass(frozen=True)
class HashPartitioning:
    """Partitions by the hash of a key so that an upsert rewrites only the affected buckets."""

    key: str
    buckets: int = 16
    column: str = "bucket"
    derived: ClassVar[bool] = True

    def value(self) -> Column:
        """Return the partition value expression."""
        return pmod(xxhash64(self.key), lit(self.buckets)).cast("int")

    def arrange(self, df: DataFrame) -> DataFrame:
        """Add the bucket column and rebalance for writing.

        Small buckets are written as one file, and large ones are split across tasks.
        """
        return df.withColumn(self.column, self.value()).hint("rebalance", self.column)


Layout = ColumnPartitioning | ByPeriod | HashPartitioning
