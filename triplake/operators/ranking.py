"""Top-N row selection per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number, spark_partition_id


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the first ``limit`` rows of each group by ``order_cols``, with a 1-based ``rank``.

    Spark also applies a ``row_number`` limit before the shuffle, so a skewed group shuffles at
    most ``limit`` rows per task. That optimization is disabled above
    ``windowGroupLimitThreshold``, in which case the per-task limit is applied explicitly.
    """
    threshold = df.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    if limit > int(threshold):
        with_task_id = df.withColumn("_task", spark_partition_id())
        df = _rank_and_limit(
            with_task_id, [*group_cols, "_task"], order_cols, limit
        ).drop("_task", "rank")
    return _rank_and_limit(df, group_cols, order_cols, limit)


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group by ``order_cols``. Null keys are grouped together."""
    return top_n_per_group(df, group_cols, order_cols, 1).drop("rank")


def _rank_and_limit(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols))
    return df.withColumn("rank", rank).filter(col("rank") <= limit)
