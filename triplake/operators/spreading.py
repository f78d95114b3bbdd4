"""DataFrame size estimation and balanced range partitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and huge if unknown."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def range_partition(df: DataFrame, *keys: str) -> DataFrame:
    """Range-partition ``df`` by ``keys`` into evenly sized, sorted partitions.

    Input position is the tiebreaker, so even identical rows can be split across partitions.
    ``df`` must be read directly from files for partitioning to be deterministic on task retries.
    """
    partitioned = df.repartitionByRange(*keys, monotonically_increasing_id())
    return partitioned.sortWithinPartitions(*keys)
