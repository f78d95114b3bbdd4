"""A distributed running total that avoids the single task of an unpartitioned Spark window."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id

from triplake.sources.literals import create_literal_df
from triplake.storage.scratch import ScratchDirectory


def running_total(
    df: DataFrame,
    order_by: Sequence[Column | str],
    amount: Column,
    output_col: str,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Add ``output_col``, the inclusive running sum of an integer ``amount`` in ``order_by`` order.

    Rows are range-partitioned and materialized in ``scratch`` to keep partition boundaries stable.
    One task computes each partition's running sum, offset by the total of the preceding partitions.
    """
    partitioned_df = scratch.keep(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    # Collects only one row per shuffle partition.
    totals = sorted(partitioned_df.groupBy("_range").agg(F.sum(amount)).collect())
    offsets = accumulate((total for _, total in totals), initial=0)
    offset_rows = [
        (row[0], offset) for row, offset in zip(totals, offsets, strict=False)
    ]
    offsets_df = create_literal_df(
        df.sparkSession, offset_rows, "_range int, _before long"
    )
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    total = col("_before") + F.sum(amount).over(window)
    return partitioned_df.join(broadcast(offsets_df), "_range").select(
        *df.columns, total.alias(output_col)
    )
