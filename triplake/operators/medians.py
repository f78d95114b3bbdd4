"""Exact medians for low-cardinality values, such as seconds or per-mille shares."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def lower_median(
    value_counts: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's row ``count`` and ``median``, the value at position ``ceil(count / 2)``.

    ``value_counts`` has one row per group and value, with its ``count``. Even a skewed group
    therefore has no more rows here than it has distinct values.
    """
    running_window = Window.partitionBy(*group_cols).orderBy(value_col)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        value_counts.select(
            *group_cols,
            value_col,
            F.sum("count").over(running_window).alias("so_far"),
            F.sum("count").over(full_window).alias("size"),
        )
        .filter(2 * col("so_far") >= col("size"))
        .groupBy(*group_cols)
        .agg(F.max("size").alias("count"), F.min(value_col).alias("median"))
    )
